"""Preparing text, vectors and links as training data for language models."""
