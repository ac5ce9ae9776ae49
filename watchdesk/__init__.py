"""A Spark warehouse and analytics library for burglar and fire alarm monitoring desks."""

__version__ = "0.2.0"
