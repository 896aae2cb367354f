"""Structured Streaming jobs over arriving sales lines and campaign events."""
