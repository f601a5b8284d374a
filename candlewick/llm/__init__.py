"""Operators that prepare text, web and embedding tables as model training data."""
