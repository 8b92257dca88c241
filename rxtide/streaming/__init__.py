"""Structured Streaming jobs that update predictions, totals and plans as files arrive."""
