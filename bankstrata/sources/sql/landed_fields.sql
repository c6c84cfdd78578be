-- One row per top-level field of each payload that is a JSON object.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS parsed FROM landed_records
), fields AS (
    SELECT record_id, source_name, landed_at,
           unnest(json_keys(parsed)) AS raw_name, unnest(parsed ->> '$.*') AS field_text
    FROM objects
    WHERE json_type(parsed) = 'OBJECT'
)
SELECT *,
       trim(lower(regexp_replace(regexp_replace(raw_name, '[^A-Za-z0-9]+', '_', 'g'),
                                 '([a-z0-9])([A-Z])', '\1_\2', 'g')), '_') AS column_name
FROM fields
