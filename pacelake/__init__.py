"""Wearable and endurance-training analytics for many athletes, on Apache Spark."""

__version__ = "0.1.0"
