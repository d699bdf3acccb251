"""Best-fit decreasing bin packing of documents into shards, keeping each group in a single shard."""
