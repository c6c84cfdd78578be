"""Aggregations for the Gold tables: customer features and monthly metrics."""
