"""Training, persistence and comparison of days-on-sale models."""
