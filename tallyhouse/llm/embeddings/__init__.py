"""Near-duplicate detection for embeddings using sorted projection passes."""
