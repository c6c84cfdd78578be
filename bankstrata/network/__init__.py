"""Graph analysis of transfers between accounts, and name-based entity resolution of customers."""
