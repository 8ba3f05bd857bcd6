"""Credit analytics on Spark: from raw payment transactions to explainable lending decisions."""

__version__ = "0.1.0"
