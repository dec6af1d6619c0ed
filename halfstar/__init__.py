"""Load, explore and predict star ratings with Spark."""

__version__ = "0.1.0"
