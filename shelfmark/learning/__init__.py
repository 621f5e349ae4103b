"""Matching models tuned or trained on candidate pairs and their labels."""
