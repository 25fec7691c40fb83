"""Clickstream and order analytics for a web shop, on Spark DataFrames."""

__version__ = "0.1.0"
