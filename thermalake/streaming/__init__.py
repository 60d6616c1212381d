"""Structured Streaming jobs over raw readings, uploaded files and clean batches."""
