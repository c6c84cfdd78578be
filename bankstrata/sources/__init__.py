"""Data I/O: source connectors, the layered store and serving targets."""
