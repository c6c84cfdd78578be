"""Versioned history, clean tables, risk features and reports for retail bank data, on Spark."""
