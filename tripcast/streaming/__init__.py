"""Structured Streaming jobs over booking loads."""
