-- with: records
WITH fates AS (
    SELECT batch_id, axis_seq, page_offset, attempt,
        CASE
            WHEN recipe_id IS NULL THEN 'without_id'
            WHEN recipe_id IN (SELECT recipe_id FROM bronze_recipes) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY recipe_id ORDER BY place) = 1 THEN 'new_written'
            ELSE 'seen_before'
        END AS fate
    FROM records
    WHERE NOT finished
)
SELECT batch_id, axis_seq, page_offset, attempt,
    count(fate) AS page_results,
    count(*) FILTER (fate = 'without_id') AS without_id,
    count(*) FILTER (fate = 'already_stored') AS already_stored,
    count(*) FILTER (fate = 'new_written') AS new_written,
    count(*) FILTER (fate = 'seen_before') AS seen_before
FROM response_verdicts r
ANTI JOIN completed_axes done
    ON done.cuisine = coalesce(r.cuisine, '__none__') AND done.diet = coalesce(r.diet, '__none__')
LEFT JOIN fates USING (batch_id, axis_seq, page_offset, attempt)
WHERE verdict = 'ok'
GROUP BY batch_id, axis_seq, page_offset, attempt
