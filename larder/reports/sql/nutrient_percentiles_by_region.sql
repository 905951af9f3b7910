-- with: nutrient_cells, recipe_region
SELECT region, nutrient, len(sorted) AS value_count,
    sorted[(25 * value_count + 99) // 100] AS p25,
    sorted[(50 * value_count + 99) // 100] AS p50,
    sorted[(75 * value_count + 99) // 100] AS p75,
    sorted[(95 * value_count + 99) // 100] AS p95
FROM (
    SELECT region, nutrient, list(nutrient_value ORDER BY nutrient_value) AS sorted
    FROM nutrient_cells JOIN recipe_region USING (recipe_id)
    WHERE nutrient_value IS NOT NULL
    GROUP BY region, nutrient
)
