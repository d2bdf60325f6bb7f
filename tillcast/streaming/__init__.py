"""Structured Streaming jobs that update tables incrementally as rows arrive.

These jobs don't set watermarks, because late data must never be dropped. Results are the same
regardless of arrival order, micro-batch boundaries or restarts.
"""
