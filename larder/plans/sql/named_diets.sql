SELECT DISTINCT recipe_id, diet_name FROM recipe_diets JOIN dim_diets USING (diet_id)
