"""Cardholder profile maintenance and lookups."""
