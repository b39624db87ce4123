"""Structured Streaming jobs that incrementally update zones and aggregates as files arrive."""
