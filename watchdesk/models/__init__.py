"""Models trained on Spark: alarm prediction, object segmentation and signal volume forecasting."""
