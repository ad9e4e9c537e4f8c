"""Forecast how long marketplace vehicles stay on sale, using Spark."""

__version__ = "0.1.0"
