"""A movie and price-index star-schema warehouse that runs entirely on Spark."""

__version__ = "0.1.0"
