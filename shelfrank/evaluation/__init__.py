"""Metrics for classifiers, rating models and top-N recommenders."""
