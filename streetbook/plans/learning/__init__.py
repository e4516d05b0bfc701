"""Models trained on the postal data with Spark ML."""
