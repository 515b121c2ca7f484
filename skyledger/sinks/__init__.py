"""Writers for text reports, extracts, topics and tables."""
