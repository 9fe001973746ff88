"""Structured Streaming jobs over the ticket request feed."""
