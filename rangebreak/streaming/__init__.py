"""Structured Streaming loaders: landed minute records into the bar store and the daily table."""
