"""Structured Streaming jobs. Each has its own checkpoint and writes its output exactly once."""
