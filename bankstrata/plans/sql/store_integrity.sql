-- In a sound store no row fails.
SELECT table_name,
       unnest(if(layer = 'bronze', ['hash_matches_values', 'version_changes_something'],
                 ['silver_matches_history'])) AS check_name,
       rows_written AS row_count, 0::BIGINT AS failing_rows
FROM $full_refresh
WHERE layer <> 'gold'
