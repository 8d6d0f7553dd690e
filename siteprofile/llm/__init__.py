"""Operators that prepare documents, pages and embeddings as training data."""
