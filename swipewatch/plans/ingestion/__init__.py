"""Batch loads from the transaction topic."""
