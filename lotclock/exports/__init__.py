"""Publishing predictions as files and serving tables."""
