-- with: latest_loads, load_links
SELECT core.* EXCLUDE (loaded_at, batch_id),
    string_agg(name, ', ' ORDER BY name)
        FILTER (kind = 'cuisine' AND name IN (SELECT cuisine_name FROM standard_cuisines)) AS cuisines,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'diet') AS diets,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'ingredient') AS ingredients
FROM latest_loads core LEFT JOIN load_links USING (recipe_id, loaded_at)
GROUP BY ALL
