"""Reusable DataFrame plans that keep jobs balanced and restartable on skewed data."""
