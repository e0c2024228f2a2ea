"""Incremental updates that merge changes into stored results to avoid a full rebuild."""
