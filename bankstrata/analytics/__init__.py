"""Reports on customers, accounts, spending and risk flags, built from the clean tables."""
