-- with: named_diets
SELECT recipe_id, title, calories_kcal, protein_g, carbs_g
FROM silver_recipes
WHERE protein_g >= 20 AND carbs_g <= 30
    AND recipe_id IN (SELECT recipe_id FROM named_diets WHERE diet_name = 'vegetarian')
    AND recipe_id IN (SELECT recipe_id FROM named_diets WHERE diet_name = 'gluten free')
