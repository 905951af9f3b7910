SELECT recipe_id, 'cuisine' AS kind, cuisine_name AS name FROM recipe_cuisines LEFT JOIN dim_cuisines USING (cuisine_id)
UNION ALL
SELECT recipe_id, 'diet', diet_name FROM recipe_diets LEFT JOIN dim_diets USING (diet_id)
UNION ALL
SELECT recipe_id, 'ingredient', ingredient_name FROM recipe_ingredients LEFT JOIN dim_ingredients USING (ingredient_id)
