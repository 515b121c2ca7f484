"""Batch entry points: each reads from input paths, writes under an output folder and returns the written data."""
