"""Structured Streaming jobs: activity rollups, streamed extraction and streamed search."""
