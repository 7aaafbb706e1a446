"""Forecast whether a learner will answer the next question correctly, on Spark."""

__version__ = "0.1.0"
