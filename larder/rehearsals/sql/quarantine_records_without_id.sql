-- with: flat_records
SELECT batch_id, axis_seq, page_offset, attempt, item_index, fetched_at, title, cuisines, diets
FROM flat_records
WHERE recipe_id IS NULL AND NOT finished
