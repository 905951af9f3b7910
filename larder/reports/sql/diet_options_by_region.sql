-- with: recipe_region, named_diets
SELECT diet_name, region, count(DISTINCT recipe_id) AS recipe_count,
    row_number() OVER (PARTITION BY diet_name ORDER BY recipe_count DESC, region) AS rank
FROM recipe_region JOIN named_diets USING (recipe_id)
GROUP BY diet_name, region
