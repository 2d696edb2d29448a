"""Readers for raw tables and feeds, and file system utilities used by jobs."""
