"""Fitted feature transformers and feature sets for click, census and rating data."""
