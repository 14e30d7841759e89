"""Structured Streaming jobs that incrementally update stored tables.

None of the jobs sets a watermark, because the shop's feeds can deliver rows days late and late data must not be
dropped. The final result is therefore independent of arrival order and micro-batch boundaries.
"""
