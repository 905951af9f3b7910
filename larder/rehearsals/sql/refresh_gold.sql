-- with: top_ingredients_by_region, top_recipes_by_nutrient, diet_options_by_region, nutrient_cube
SELECT mart, group_name, item, value::DECIMAL(16, 2) AS value, rank
FROM (
    SELECT 'top_ingredients_by_region', region, ingredient_name, frequency_pct, rank FROM top_ingredients_by_region
    UNION ALL
    SELECT 'top_recipes_by_nutrient', nutrient, recipe_id::VARCHAR, nutrient_value, rank FROM top_recipes_by_nutrient
    UNION ALL
    SELECT 'diet_options_by_region', diet_name, region, recipe_count, rank FROM diet_options_by_region
    UNION ALL
    SELECT 'avg_nutrients_by_region', region, nutrient, mean_value, NULL FROM nutrient_cube WHERE grain = 'region'
) AS digest (mart, group_name, item, value, rank)
