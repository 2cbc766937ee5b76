"""Detection of duplicate passages across documents using a partitioned enhanced suffix array."""
