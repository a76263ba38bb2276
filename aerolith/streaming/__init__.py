"""Structured Streaming jobs over landed messages, observation files and alerts."""
