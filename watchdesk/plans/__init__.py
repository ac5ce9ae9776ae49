"""Lazy transformations from source tables to the star schema. This package performs no writes."""
