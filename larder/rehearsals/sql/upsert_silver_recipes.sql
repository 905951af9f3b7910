-- with: latest_loads
SELECT * EXCLUDE (loaded_at, batch_id),
    if(recipe_id IN (SELECT recipe_id FROM silver_recipes), 'updated', 'inserted') AS merge_action
FROM latest_loads
UNION ALL
SELECT recipe_id, title, instructions_text, COLUMNS('_(kcal|g|mg)$'), 'kept'
FROM silver_recipes ANTI JOIN latest_loads USING (recipe_id)
