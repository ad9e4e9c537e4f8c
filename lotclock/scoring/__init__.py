"""Model scoring for active listings."""
