"""Reliability and production-loss analytics for field equipment, on Spark."""

__version__ = "0.2.0"
