"""Chartlake: a medical records data warehouse and analytics built on Spark."""

__version__ = "0.2.0"
