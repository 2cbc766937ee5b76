"""The feature store, individual feature sets, and model inputs derived from them."""
