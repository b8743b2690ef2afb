"""Structured Streaming jobs that incrementally update tables as input files arrive."""
