-- with: cleaned_loads, latest_loads, load_links
WITH remaining AS (
    FROM cleaned_loads
    WHERE batch_id NOT IN (SELECT batch_id FROM crawl_batches WHERE status = 'failed')
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY recipe_id)
), recipes AS (
    SELECT core.*,
        string_agg(name, ', ' ORDER BY name)
            FILTER (kind = 'cuisine' AND name IN (SELECT cuisine_name FROM standard_cuisines)) AS cuisines,
        string_agg(name, ', ' ORDER BY name) FILTER (kind = 'diet') AS diets,
        string_agg(name, ', ' ORDER BY name) FILTER (kind = 'ingredient') AS ingredients
    FROM remaining core LEFT JOIN load_links USING (recipe_id, loaded_at)
    GROUP BY ALL
)
SELECT before.recipe_id,
    CASE WHEN recipes.loaded_at IS NULL THEN 'deleted' WHEN recipes.loaded_at = before.loaded_at THEN 'kept'
        ELSE 'restored' END AS rollback_action,
    recipes.* EXCLUDE (recipe_id, loaded_at, batch_id)
FROM latest_loads before LEFT JOIN recipes USING (recipe_id)
