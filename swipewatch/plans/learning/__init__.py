"""Training, tuning, comparing and backtesting models."""
