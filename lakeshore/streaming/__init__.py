"""Continuous variants of the jobs, on Structured Streaming."""
