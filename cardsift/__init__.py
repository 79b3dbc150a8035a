"""Batch and streaming fraud analytics for card payments on Apache Spark."""

__version__ = "0.1.0"
