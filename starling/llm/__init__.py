"""Operators for building training corpora from documents, embeddings and labels."""
