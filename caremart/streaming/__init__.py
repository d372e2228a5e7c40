"""Incremental (Structured Streaming) jobs over append-only journals."""
