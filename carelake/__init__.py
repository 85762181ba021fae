"""Hospital analytics on Spark: from CSV extracts to a validated model, reports and live metrics."""

__version__ = "0.1.0"
