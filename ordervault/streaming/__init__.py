"""Continuous (Structured Streaming) versions of the update and aggregate jobs."""
