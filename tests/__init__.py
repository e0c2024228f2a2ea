"""Tests for the ratewright library."""
