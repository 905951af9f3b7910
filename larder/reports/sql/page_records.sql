-- with: records
SELECT batch_id, axis_seq, page_offset, attempt, item_index,
    coalesce(nullif(concat_ws('+', nullif(cuisine, ''), nullif(diet, '')), ''), 'no-filter') AS axis_label,
    recipe_id, title
FROM records
