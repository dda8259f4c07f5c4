"""Structured Streaming stages shared by the streaming jobs."""
