"""Structured Streaming jobs over the readings and responses tables."""
