"""Structured Streaming jobs that incrementally merge incoming feed data into tables."""
