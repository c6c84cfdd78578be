"""Pipelines that move data through the Bronze, Silver and Gold layers of a store."""
