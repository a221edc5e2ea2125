"""Structured Streaming jobs that incrementally update stored tables.

No job sets a watermark, because corrections arrive weeks late and must still be applied. Results
are therefore independent of arrival order, batch boundaries and restarts. State is kept on disk
because it never expires.
"""
