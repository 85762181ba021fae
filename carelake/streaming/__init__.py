"""Structured Streaming jobs that incrementally update counters and tables as files arrive."""
