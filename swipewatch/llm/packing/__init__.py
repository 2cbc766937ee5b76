"""Packing of tokenized documents into fixed-capacity training sequences."""
