"""Near-duplicate detection with SimHash fingerprints and the generalised pigeonhole principle."""
