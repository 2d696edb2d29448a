"""Batch jobs. Each takes a session and a source location and returns its result as a DataFrame."""
