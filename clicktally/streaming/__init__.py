"""Structured Streaming jobs over the activity feed and over arriving corpus files."""
