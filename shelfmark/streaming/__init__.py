"""Structured Streaming jobs that monitor a landing folder."""
