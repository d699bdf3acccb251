"""Near-duplicate document detection with weighted MinHash: TF-IDF shingles, LSH banding and exact verification."""
