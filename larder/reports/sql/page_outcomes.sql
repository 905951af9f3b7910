-- with: response_verdicts
SELECT batch_id, axis_seq, page_offset,
    coalesce(
        first(verdict ORDER BY turn) FILTER (verdict IS NOT NULL), if(count(*) = 3, 'exhausted', 'unfinished')
    ) AS outcome,
    coalesce(min(turn) FILTER (verdict IS NOT NULL), count(*))::INT AS attempts_used,
    (first(len(results) ORDER BY turn) FILTER (verdict IS NOT NULL))::INT AS result_count
FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id, axis_seq, page_offset ORDER BY attempt) AS turn
    FROM response_verdicts
)
WHERE turn <= 3
GROUP BY batch_id, axis_seq, page_offset
