"""Disease-surveillance time series on Spark: load, harmonise, merge, forecast and publish."""

__version__ = "0.1.0"
