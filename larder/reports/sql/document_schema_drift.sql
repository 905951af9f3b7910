-- with: records
SELECT field.key AS field_name,
    CASE
        WHEN field.type = 'VARCHAR' THEN 'string'
        WHEN field.type IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(field.type)
        ELSE 'number'
    END AS json_type,
    count(*) AS record_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM records, json_each(record) AS field
WHERE json_type(record) = 'OBJECT'
GROUP BY 1, 2
