"""Structured Streaming jobs: incremental profiling and request counting."""
