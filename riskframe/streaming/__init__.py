"""Structured Streaming jobs that score records and keep result tables up to date."""
