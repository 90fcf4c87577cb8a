"""Structured Streaming over arriving log lines: sources and jobs."""
