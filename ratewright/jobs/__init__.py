"""Batch jobs that write their results to storage: landing, building, validation, refresh and sampling.

If no output folder is given, a job writes to a new scratch folder that is kept until the
application exits.
"""
