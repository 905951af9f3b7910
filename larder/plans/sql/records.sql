-- with: response_verdicts
SELECT *,
    (record ->> 'id')::BIGINT AS recipe_id,
    record ->> 'title' AS title,
    (batch_id, axis_seq, page_offset, attempt, item_index) AS place,
    EXISTS (
        FROM completed_axes done
        WHERE done.cuisine = coalesce(r.cuisine, '__none__') AND done.diet = coalesce(r.diet, '__none__')
    ) AS finished
FROM (
    SELECT * EXCLUDE (results), unnest(results) AS record, generate_subscripts(results, 1)::INT - 1 AS item_index
    FROM response_verdicts
) r
