"""Structured Streaming jobs.

Each job checkpoints its progress and writes every micro-batch under its batch label, so a restart neither loses nor
duplicates events. No job sets a watermark, so late events are always processed.

By default, a job processes the available data and returns. With `every="30 seconds"`, it keeps running at that trigger
interval and returns the active `StreamingQuery`.
"""
