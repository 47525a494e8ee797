"""Fuel-price ingestion, next-day forecasts and dashboard queries on Apache Spark."""

__version__ = "0.1.0"
