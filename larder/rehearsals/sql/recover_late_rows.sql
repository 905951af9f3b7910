-- with: late_bronze_rows, load_links
SELECT core.* EXCLUDE (loaded_at, batch_id),
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'cuisine') AS cuisines,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'diet') AS diets,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'ingredient') AS ingredients
FROM latest_loads core
SEMI JOIN late_bronze_rows USING (recipe_id)
LEFT JOIN load_links USING (recipe_id, loaded_at)
GROUP BY ALL
