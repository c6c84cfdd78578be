SELECT source_name, raw_name, column_name,
       coalesce(list_contains(names, column_name), false) AS is_expected,
       count(DISTINCT record_id) AS record_count, min(landed_at) AS first_landed_at
FROM $landed_fields LEFT JOIN $declared_columns USING (source_name)
GROUP BY ALL
