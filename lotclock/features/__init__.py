"""Training tables, vocabularies, feature vectors and feature screening."""
