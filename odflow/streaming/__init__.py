"""Structured Streaming jobs over the booking segments and the change feed."""
