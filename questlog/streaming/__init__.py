"""Structured Streaming jobs: family extraction, stateful request decisions and progress reporting."""
