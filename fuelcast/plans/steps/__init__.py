"""Queries that expose the output of individual pipeline steps, for tracing dropped or changed rows."""
