"""Incremental (Structured Streaming) versions of the analyses."""
