-- with: axis_coverage, appended_recipes
SELECT *,
    (SELECT count(*) FROM appended_recipes a WHERE a.batch_id = v.batch_id AND a.axis_seq = v.axis_seq) AS written
FROM (
    SELECT batch_id, axis_seq,
        first(coalesce(cuisine, '__none__') ORDER BY page_offset, attempt) AS cuisine,
        first(coalesce(diet, '__none__') ORDER BY page_offset, attempt) AS diet,
        min(fetched_at) AS first_fetch,
        max(fetched_at) AS last_fetch
    FROM api_responses
    GROUP BY batch_id, axis_seq
) v
JOIN axis_coverage USING (batch_id, axis_seq)
