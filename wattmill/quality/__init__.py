"""Data-quality checks on raw files, stored tables and marts."""
