"""Structured Streaming jobs that incrementally update decisions and customer summaries."""
