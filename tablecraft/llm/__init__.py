"""Operators for preparing text, vector and web-page corpora for model training."""
