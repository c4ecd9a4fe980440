"""Structured Streaming jobs that keep staged tables current."""
