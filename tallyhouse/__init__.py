"""Order analytics for an online marketplace, built on Spark DataFrames."""

__version__ = "0.1.0"
