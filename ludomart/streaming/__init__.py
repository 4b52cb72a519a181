"""Streaming jobs that incrementally update stored tables as files arrive.

A row can arrive months after its event time, so no stream sets a watermark. Late data is never
dropped, and results are independent of arrival order and batch size.
"""
