"""Data quality checks, profiling, fingerprints and reconciliations."""
