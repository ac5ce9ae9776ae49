"""Warehouse tables updated incrementally from streams of extract files."""
