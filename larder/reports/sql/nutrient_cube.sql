-- with: nutrient_cells, recipe_region, named_diets
WITH members AS (
    SELECT recipe_id, 'region_diet' AS grain, region, diet_name FROM recipe_region JOIN named_diets USING (recipe_id)
    UNION ALL SELECT recipe_id, 'region', region, '__all__' FROM recipe_region
    UNION ALL SELECT recipe_id, 'diet', '__all__', diet_name FROM named_diets
    UNION ALL SELECT recipe_id, 'total', '__all__', '__all__' FROM silver_recipes
)
SELECT grain, region, diet_name, nutrient, count(*) AS recipe_count, count(nutrient_value) AS value_count,
    (
        ((sum(nutrient_value) * 200)::HUGEINT + sign(sum(nutrient_value)) * value_count) // (2 * value_count) * 0.01
    )::DECIMAL(16, 2) AS mean_value
FROM members JOIN nutrient_cells USING (recipe_id)
GROUP BY grain, region, diet_name, nutrient
