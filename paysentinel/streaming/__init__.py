"""Structured Streaming jobs of the payment monitor."""
