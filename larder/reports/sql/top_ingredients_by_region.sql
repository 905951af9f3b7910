-- with: recipe_region, named_ingredients
SELECT region, ingredient_name, count(DISTINCT recipe_id) AS recipe_count, total_recipes,
    ((20000 * recipe_count + total_recipes) // (2 * total_recipes) * 0.01)::DECIMAL(5, 2) AS frequency_pct,
    row_number() OVER (PARTITION BY region ORDER BY recipe_count DESC, ingredient_name) AS rank
FROM recipe_region
JOIN named_ingredients USING (recipe_id)
JOIN (SELECT region, count(*) AS total_recipes FROM recipe_region GROUP BY region) USING (region)
WHERE ingredient_name <> 'salt'
GROUP BY region, ingredient_name, total_recipes
QUALIFY rank <= 5
