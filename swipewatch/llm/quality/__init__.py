"""Document quality scoring with weighted rules or a trained classifier."""
