"""Readers and writers for input tables, JSON documents, feeds, the warehouse and databases."""
