-- with: waiting_loads, stored_names, load_links
SELECT core.*,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'cuisine') AS cuisines,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'diet') AS diets,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'ingredient') AS ingredients
FROM (
    SELECT * EXCLUDE (loaded_at, batch_id) FROM waiting_loads
    UNION ALL
    SELECT recipe_id, title, instructions_text, COLUMNS('_(kcal|g|mg)$')
    FROM silver_recipes ANTI JOIN waiting_loads USING (recipe_id)
) core
LEFT JOIN (
    SELECT recipe_id, kind, name FROM load_links SEMI JOIN waiting_loads USING (recipe_id, loaded_at)
    UNION ALL
    FROM stored_names ANTI JOIN waiting_loads USING (recipe_id)
) USING (recipe_id)
GROUP BY ALL
