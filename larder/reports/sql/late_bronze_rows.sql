-- with: latest_loads
SELECT recipe_id, loaded_at, batch_id, if(s.recipe_id IS NULL, 'missing', 'stale') AS problem
FROM latest_loads LEFT JOIN silver_recipes s USING (recipe_id)
WHERE loaded_at <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND coalesce(updated_at < loaded_at, true)
