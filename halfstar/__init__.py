"""Load, explore, split and model half-star ratings with PySpark."""

__version__ = "0.1.0"
