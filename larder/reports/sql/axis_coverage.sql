-- with: page_outcomes
WITH planned AS (
    SELECT *,
        CASE
            WHEN outcome IS NULL THEN 'missing_page'
            WHEN outcome <> 'ok' THEN outcome
            WHEN result_count < 100 THEN 'end_of_results'
            WHEN page_offset = 900 THEN 'page_limit'
        END AS stop
    FROM (SELECT DISTINCT batch_id, axis_seq, unnest(range(0, 1000, 100)) AS page_offset FROM page_outcomes)
    LEFT JOIN page_outcomes USING (batch_id, axis_seq, page_offset)
    QUALIFY page_offset <= min(page_offset) FILTER (stop IS NOT NULL) OVER (PARTITION BY batch_id, axis_seq)
)
SELECT batch_id, axis_seq,
    max(stop) IN ('end_of_results', 'page_limit') AS completed,
    max(stop) = 'page_limit' AS truncated,
    max(stop) AS stop_reason,
    count(result_count)::INT AS pages_read,
    coalesce(sum(result_count), 0)::BIGINT AS records_read
FROM planned
GROUP BY batch_id, axis_seq
