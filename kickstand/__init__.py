"""Analytics for docked bike-share networks, built on Apache Spark."""

__version__ = "0.1.0"
