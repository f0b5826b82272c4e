"""Column-level building blocks: tokenisers, value cleaning, recodes and statistics."""
