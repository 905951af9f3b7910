-- with: visits
WITH closed AS (
    SELECT batch_id, coalesce(min(started_at), min(first_fetch)) AS started_at, max(last_fetch) AS finished_at,
        CASE
            WHEN bool_or(stop_reason IN ('quota', 'api_error', 'exhausted')) THEN 'quota_stopped'
            WHEN bool_or(NOT completed) THEN 'failed'
            ELSE 'success'
        END AS status,
        sum(written)::BIGINT AS rows_written
    FROM visits LEFT JOIN crawl_batches ledger USING (batch_id)
    WHERE coalesce(ledger.status, 'running') = 'running'
    GROUP BY batch_id
)
FROM closed UNION ALL BY NAME FROM crawl_batches ANTI JOIN closed USING (batch_id)
