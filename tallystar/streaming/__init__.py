"""Structured Streaming versions of the batch loads, for inputs that arrive throughout the day."""
