"""The manual review queue for flagged payments, and analyst decisions."""
