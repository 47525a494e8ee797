"""Reporting queries: dashboard panels, market statistics and data quality checks."""
