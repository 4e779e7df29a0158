"""Structured Streaming stages and jobs."""
