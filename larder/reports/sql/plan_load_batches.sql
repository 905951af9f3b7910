SELECT (place - 1) // 500 + 1 AS batch_number, count(*) AS row_count,
    arg_min(loaded_at, place) AS first_loaded_at, arg_min(recipe_id, place) AS first_recipe_id,
    arg_max(loaded_at, place) AS last_loaded_at, arg_max(recipe_id, place) AS last_recipe_id
FROM (
    SELECT loaded_at, recipe_id, row_number() OVER (ORDER BY loaded_at, recipe_id) AS place
    FROM bronze_recipes
    WHERE loaded_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
    GROUP BY loaded_at, recipe_id
)
GROUP BY batch_number
