SELECT f['transaction_id'] AS transaction_id,
       coalesce(f['account_id'], 'unknown') AS account_id,
       CASE WHEN regexp_matches(f['transaction_date'], '^\d{4}-\d\d-\d\d')
                 AND f['transaction_date'] >= '0001'
            THEN try_cast(left(f['transaction_date'], 10) AS DATE) END AS transaction_date,
       CASE WHEN regexp_full_match(f['amount'], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(f['amount'] AS DOUBLE))
            THEN f['amount']::DOUBLE ELSE 0 END AS amount,
       coalesce(f['transaction_type'], 'unknown') AS transaction_type,
       coalesce(f['merchant_category'], 'unknown') AS merchant_category,
       coalesce(f['status'], 'unknown') AS status,
       coalesce(f['reference_code'], 'unknown') AS reference_code,
       record_id
FROM $accepted_records
WHERE source_name = 'account_transactions'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC, record_id DESC) = 1
