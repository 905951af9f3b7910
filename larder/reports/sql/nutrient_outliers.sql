-- with: nutrient_cells
SELECT recipe_id, nutrient, nutrient_value, (q3 + 3 * (q3 - q1))::DECIMAL(16, 1) AS upper_fence
FROM nutrient_cells
JOIN (
    SELECT nutrient, sorted[(len(sorted) + 3) // 4] AS q1, sorted[(3 * len(sorted) + 3) // 4] AS q3
    FROM (
        SELECT nutrient, list(nutrient_value ORDER BY nutrient_value) AS sorted
        FROM nutrient_cells
        WHERE nutrient_value IS NOT NULL
        GROUP BY nutrient
    )
) USING (nutrient)
WHERE nutrient_value > upper_fence
