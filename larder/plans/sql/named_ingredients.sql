SELECT * FROM recipe_ingredients JOIN dim_ingredients USING (ingredient_id)
