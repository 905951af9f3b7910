-- with: loads
SELECT recipe_id, loaded_at, batch_id,
    CASE
        WHEN NOT is_valid THEN 'rejected'
        WHEN loaded_at < max(loaded_at) FILTER (is_valid) OVER (PARTITION BY recipe_id) THEN 'superseded'
        WHEN recipe_id IN (SELECT recipe_id FROM silver_recipes) THEN 'updated'
        ELSE 'inserted'
    END AS fate
FROM loads
WHERE loaded_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
