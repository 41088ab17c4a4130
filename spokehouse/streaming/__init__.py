"""Structured Streaming jobs that incrementally update warehouse tables.

Each job takes a streaming DataFrame and a warehouse, and returns the started query. Trips can
arrive months late and must still be processed, so no job uses a watermark.
"""
