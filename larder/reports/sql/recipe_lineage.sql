-- with: loads
SELECT recipe_id, load_count, rejected_loads, first_loaded_at, batch_id, cuisine_filter, extracted_at, loaded_at,
    status AS batch_status,
    recipe_id IN (SELECT recipe_id FROM silver_recipes) AS in_silver
FROM (
    SELECT recipe_id, count(*) AS load_count, count(*) FILTER (NOT is_valid) AS rejected_loads,
        min(loaded_at) AS first_loaded_at
    FROM loads
    GROUP BY recipe_id
)
LEFT JOIN (FROM loads WHERE is_valid QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY recipe_id))
    USING (recipe_id)
LEFT JOIN crawl_batches USING (batch_id)
