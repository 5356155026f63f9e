"""Structured Streaming jobs that incrementally update tables as data arrives.

No job sets a watermark: like the warehouse, they accept arbitrarily late records.
"""
