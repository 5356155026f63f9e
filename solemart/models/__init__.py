"""Spark ML models of prices, premiums and risk, evaluated on time-based holdout sets."""
