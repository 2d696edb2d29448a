"""Models trained on order and account data."""
