"""Warehouse storage: keyed Parquet tables in the Spark catalog, partitioned by month."""
