"""End-to-end batch jobs that build models and exports from source files."""
