SELECT DISTINCT recipe_id, region FROM recipe_cuisines JOIN dim_cuisines USING (cuisine_id) WHERE region IS NOT NULL
