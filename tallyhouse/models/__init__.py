"""Ratings, recounts, predictions and fraud screening."""
