"""Engagement, conversion and revenue analytics for online shops, on Apache Spark."""

__version__ = "0.1.0"
