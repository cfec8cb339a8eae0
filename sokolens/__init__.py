"""Market analytics for classified adverts, on Apache Spark."""

__version__ = "0.1.0"
