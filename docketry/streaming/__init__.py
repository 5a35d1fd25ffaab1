"""Structured Streaming jobs that checkpoint their progress and can be restarted."""
