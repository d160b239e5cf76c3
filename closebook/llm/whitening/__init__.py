"""Whiten embeddings into uncorrelated components with unit variance."""
