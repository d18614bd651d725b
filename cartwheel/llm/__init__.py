"""Preparing text, pages and embeddings for the training of language models."""
