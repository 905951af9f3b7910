-- with: recipe_region
SELECT coalesce(region, '__none__') AS region,
    count(*) AS total_recipes,
    count(title) AS with_core_row,
    count(*) FILTER (recipe_id IN (SELECT recipe_id FROM recipe_ingredients)) AS with_ingredients,
    count(calories_kcal + protein_g + fat_g + carbs_g + fiber_g + sugar_g + sodium_mg + iron_mg) AS with_all_nutrients
FROM recipe_region FULL JOIN silver_recipes USING (recipe_id)
GROUP BY ALL
