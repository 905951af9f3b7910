-- with: recipe_region
SELECT recipe_id, coalesce(region, '__none__') AS region, title, COLUMNS('_(kcal|g|mg)$'),
    (SELECT count(*) FROM recipe_ingredients l WHERE l.recipe_id = s.recipe_id) AS ingredient_count,
    (SELECT count(*) FROM recipe_diets l WHERE l.recipe_id = s.recipe_id) AS diet_count,
    1 / count(*) OVER (PARTITION BY recipe_id) AS weight
FROM silver_recipes s LEFT JOIN recipe_region USING (recipe_id)
