"""Score energy production forecasts against metered output, on Spark."""

__version__ = "0.1.0"
