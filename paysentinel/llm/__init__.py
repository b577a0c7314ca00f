"""Operators that prepare text for training language models: filtering, deduplication, scanning, formatting, encoding."""
