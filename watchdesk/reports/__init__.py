"""Reports for dashboards and monitoring desk management. Each takes a ``StarSchema`` and returns a DataFrame."""
