"""Operators that prepare text, vectors and URLs for model training."""
