"""Structured Streaming jobs that keep model inputs and scores up to date."""
