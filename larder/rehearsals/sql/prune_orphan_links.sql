SELECT dimension, recipe_id, member_id,
    recipe_id NOT IN (SELECT recipe_id FROM silver_recipes) AS recipe_missing,
    name IS NULL AS member_missing
FROM (
    SELECT 'cuisine' AS dimension, recipe_id, cuisine_id AS member_id, cuisine_name AS name
    FROM recipe_cuisines LEFT JOIN dim_cuisines USING (cuisine_id)
    UNION ALL
    SELECT 'diet', recipe_id, diet_id, diet_name FROM recipe_diets LEFT JOIN dim_diets USING (diet_id)
    UNION ALL
    SELECT 'ingredient', recipe_id, ingredient_id, ingredient_name
    FROM recipe_ingredients LEFT JOIN dim_ingredients USING (ingredient_id)
)
WHERE name IS NULL OR recipe_id NOT IN (SELECT recipe_id FROM silver_recipes)
