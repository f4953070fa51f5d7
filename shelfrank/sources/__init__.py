"""Readers for raw input data and writers for published results."""
