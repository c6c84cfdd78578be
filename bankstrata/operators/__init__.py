"""Domain-agnostic table operators: versioning, cleaning, joins, ordering and graphs."""
