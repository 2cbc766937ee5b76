"""Rule-based and model-based payment scoring, and conversion of scores into predictions and alerts."""
