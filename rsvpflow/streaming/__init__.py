"""Structured Streaming: per-batch stores, sinks and long-running jobs."""
