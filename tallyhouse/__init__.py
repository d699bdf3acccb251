"""Commercial analytics for a wholesale distributor, on Spark: from raw exports to the weekly call queue."""
