"""Counting, cleaning and analysing police incident data with Spark."""

__version__ = "0.1.0"
