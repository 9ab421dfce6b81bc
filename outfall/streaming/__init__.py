"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Reads and changes can arrive months late and must still be processed, so no job uses a watermark.
"""
