-- with: waiting_bronze_rows
SELECT TIMESTAMPTZ '2025-07-01 00:00:00+00' AS mark,
    coalesce(max(loaded_at), mark) AS next_mark,
    count(*) AS waiting_rows,
    count(*) FILTER (fate = 'rejected') AS invalid_rows,
    count(*) FILTER (fate IN ('inserted', 'updated')) AS recipes_to_merge
FROM waiting_bronze_rows
