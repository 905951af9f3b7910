SELECT 'cuisine' AS dimension, cuisine_id AS member_id, cuisine_name AS member_name
FROM dim_cuisines ANTI JOIN recipe_cuisines USING (cuisine_id)
UNION ALL
SELECT 'diet', diet_id, diet_name FROM dim_diets ANTI JOIN recipe_diets USING (diet_id)
UNION ALL
SELECT 'ingredient', ingredient_id, ingredient_name
FROM dim_ingredients ANTI JOIN recipe_ingredients USING (ingredient_id)
