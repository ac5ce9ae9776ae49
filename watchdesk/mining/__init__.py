"""Data mining: connected components, frequent patterns and sketch-based approximate aggregations."""
