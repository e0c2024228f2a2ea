"""Structured Streaming jobs that incrementally update result tables as source files arrive.

None of them sets a watermark, because a claim can be reopened years after its last transaction and
late-arriving records must still count. Results never depend on arrival order or micro-batch boundaries.
"""
