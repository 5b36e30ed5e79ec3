"""Structured Streaming jobs that incrementally update output tables as source files arrive."""
