-- The records that are not quarantined, with their fields by column name.
SELECT record_id, source_name, landed_at, map(list(column_name), list(field_text)) AS f
FROM $landed_fields ANTI JOIN $landed_quarantine USING (record_id)
GROUP BY ALL
