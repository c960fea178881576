"""Structured Streaming jobs that incrementally update the stores as new files arrive."""
