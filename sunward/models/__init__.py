"""Models trained on the raw tables."""
