"""Structured Streaming jobs over the fare update feed and landing CSV files."""
