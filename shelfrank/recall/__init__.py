"""Candidate generation: item-to-item similarity and per-user recommendations."""
