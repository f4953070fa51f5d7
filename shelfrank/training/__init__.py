"""Data-parallel gradient training for models whose weights are stored in a DataFrame."""
