"""Exact and approximate rollups by user, merchant, location and day."""
