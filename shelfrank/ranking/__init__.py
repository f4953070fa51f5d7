"""Ranking models for click-through rate and rating prediction."""
