"""Price-series analytics on Spark: indicators, linear forecasts, portfolios and live feeds."""

__version__ = "0.1.0"
