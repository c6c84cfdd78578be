"""Models trained on the clean tables: risk, segments, categories, anomalies and trends."""
