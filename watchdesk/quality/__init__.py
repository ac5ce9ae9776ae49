"""Data quality checks: on the sources before a load, and on the star schema after it."""
