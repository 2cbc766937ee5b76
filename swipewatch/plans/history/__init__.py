"""Queries, label backfills and data quality checks for the stored payment history."""
