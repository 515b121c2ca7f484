"""Readers for archives, text extracts, topics and tables."""
