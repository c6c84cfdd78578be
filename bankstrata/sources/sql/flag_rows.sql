-- The distinct delivered flag rows, raw.
SELECT DISTINCT * FROM risk_flags
