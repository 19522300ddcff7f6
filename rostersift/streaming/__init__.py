"""Structured Streaming jobs that process incoming files and updates.

Each ``start_`` function takes a streaming DataFrame and a `Warehouse`, and resumes from the checkpoints
stored there. No job uses a watermark, because late updates are still valid and must never be dropped.
"""
