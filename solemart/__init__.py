"""Solemart: ingestion, warehouse and analytics for the shoe resale market, on Spark."""

__version__ = "0.1.0"
