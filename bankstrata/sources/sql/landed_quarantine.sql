WITH findings AS (
    SELECT record_id,
           bool_or(column_name = '') OR count(DISTINCT column_name) < count(*) AS bad_name,
           bool_or(NOT list_contains(names, column_name)) AS unexpected,
           bool_or(column_name = names[1] AND field_text <> '') AS has_key
    FROM $landed_fields JOIN $declared_columns USING (source_name)
    GROUP BY record_id
)
SELECT record_id, source_name,
       CASE WHEN names IS NULL THEN 'unknown_source'
            WHEN json_type(CASE WHEN json_valid(payload) THEN payload END)
                 IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN bad_name THEN 'bad_name'
            WHEN unexpected THEN 'unexpected_column'
            WHEN has_key IS NOT true THEN 'missing_key' END AS reason,
       payload
FROM landed_records
LEFT JOIN $declared_columns USING (source_name)
LEFT JOIN findings USING (record_id)
WHERE reason IS NOT NULL
