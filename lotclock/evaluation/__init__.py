"""Model evaluation reports based on the score log."""
