-- with: items
SELECT batch_id, count(*) AS row_count,
    count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (
        list_count([calories_kcal, protein_g, fat_g, carbs_g, fiber_g, sugar_g, sodium_mg, iron_mg]) < 8
    ) AS incomplete_nutrition,
    count(*) FILTER (
        try(json_type(instructions_raw)) IS DISTINCT FROM 'ARRAY'
        OR try(json_type(extended_ingredients)) IS DISTINCT FROM 'ARRAY'
    ) AS damaged_json,
    coalesce(sum(listed), 0)::BIGINT AS item_count,
    coalesce(sum(unrecognized), 0)::BIGINT AS unrecognized_items
FROM loads
LEFT JOIN (
    SELECT recipe_id, loaded_at, count(*) AS listed, count(*) FILTER (coalesce(item_id, 0) = 0) AS unrecognized
    FROM items
    GROUP BY recipe_id, loaded_at
) USING (recipe_id, loaded_at)
GROUP BY batch_id
