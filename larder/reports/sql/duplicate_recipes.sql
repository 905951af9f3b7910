SELECT recipe_id, min(recipe_id) OVER same AS kept_recipe_id, count(*) OVER same AS group_size
FROM silver_recipes
JOIN (SELECT recipe_id, list(ingredient_id ORDER BY ingredient_id) AS ids FROM recipe_ingredients GROUP BY 1)
    USING (recipe_id)
WINDOW same AS (PARTITION BY ids, trim(regexp_replace(lower(title), '[\s\v\x85\pZ]+', ' ', 'g')))
QUALIFY group_size > 1
