"""Incremental (Structured Streaming) versions of the study's jobs."""
