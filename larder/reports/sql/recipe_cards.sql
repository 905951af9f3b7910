-- with: stored_names, recipe_region
SELECT recipe_id, title, calories_kcal,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'ingredient') AS ingredients,
    count(name) FILTER (kind = 'ingredient') AS ingredient_count,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'cuisine') AS cuisines,
    (SELECT string_agg(region, ', ' ORDER BY region) FROM recipe_region r WHERE r.recipe_id = s.recipe_id) AS regions,
    string_agg(name, ', ' ORDER BY name) FILTER (kind = 'diet') AS diets
FROM silver_recipes s LEFT JOIN stored_names USING (recipe_id)
GROUP BY recipe_id, title, calories_kcal
