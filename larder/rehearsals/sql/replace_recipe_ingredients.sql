-- with: latest_loads, extract_recipe_ingredients, named_ingredients
SELECT recipe_id, ingredient_name, amount, unit, true AS replaced
FROM extract_recipe_ingredients SEMI JOIN latest_loads USING (recipe_id, loaded_at)
UNION ALL
SELECT recipe_id, ingredient_name, amount, unit, false
FROM named_ingredients ANTI JOIN latest_loads USING (recipe_id)
