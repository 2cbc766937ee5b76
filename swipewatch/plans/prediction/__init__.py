"""Fraud prediction for stored payments, and the entry point for batch and streaming inference."""
