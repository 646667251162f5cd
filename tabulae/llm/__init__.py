"""Operators that prepare text, pages, conversations and vectors for model training."""
