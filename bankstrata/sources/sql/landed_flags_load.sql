WITH year_first AS (
    SELECT *,
           regexp_replace(f['flag_date'], '^(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1') AS raised,
           regexp_replace(f['resolved_date'], '^(\d\d)/(\d\d)/(\d{4})', '\3-\2-\1') AS closed
    FROM $accepted_records
    WHERE source_name = 'risk_flags'
)
SELECT f['flag_id'] AS flag_id,
       coalesce(f['customer_id'], 'unknown') AS customer_id,
       coalesce(f['flag_type'], 'unknown') AS flag_type,
       CASE WHEN regexp_matches(raised, '^\d{4}-\d\d-\d\d') AND raised >= '0001'
            THEN try_cast(left(raised, 10) AS DATE) END AS flag_date,
       coalesce(f['severity'], 'unknown') AS severity,
       coalesce(lower(trim(f['resolved'], ' ')) IN ('1', 'true', 't', 'yes', 'y'), false)
           AS resolved,
       CASE WHEN regexp_matches(closed, '^\d{4}-\d\d-\d\d') AND closed >= '0001'
            THEN try_cast(left(closed, 10) AS DATE) END AS resolved_date,
       coalesce(f['notes'], 'unknown') AS notes,
       record_id
FROM year_first
QUALIFY row_number() OVER (PARTITION BY flag_id ORDER BY landed_at DESC, record_id DESC) = 1
