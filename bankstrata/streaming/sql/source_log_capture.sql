WITH contents AS (
    SELECT *, CASE WHEN operation <> 'delete' THEN regexp_replace(regexp_replace(
        json_array(account_image, transaction_image, flag_image, summary_image)::VARCHAR,
        '":NaN', '":null', 'g'), '":-0\.0([,}])', '":0.0\1', 'g') END AS content
    FROM $committed_changes
), effective AS (
    SELECT *, lag(content) OVER (
        PARTITION BY table_name, record_key ORDER BY commit_position) AS old
    FROM contents
    QUALIFY content IS DISTINCT FROM old
)
SELECT table_name, record_key, committed_at,
       CASE WHEN content IS NULL THEN 'delete' WHEN old IS NULL THEN 'insert' ELSE 'update' END
           AS operation,
       content IS NOT NULL
           AND commit_position = max(commit_position) OVER (PARTITION BY table_name, record_key)
           AS is_current
FROM effective
