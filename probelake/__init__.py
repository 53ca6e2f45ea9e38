"""A star-schema data lake and analytics for network measurements, built on PySpark."""
