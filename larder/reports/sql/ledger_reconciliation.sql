-- with: loads
SELECT batch_id, status, rows_written,
    count(recipe_id) AS stored_rows,
    count(*) FILTER (loaded_at > finished_at) AS late_rows,
    CASE
        WHEN status IS NULL THEN 'no_ledger'
        WHEN rows_written IS NULL THEN 'no_claim'
        WHEN rows_written = stored_rows THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM crawl_batches FULL JOIN loads USING (batch_id)
GROUP BY batch_id, status, rows_written
