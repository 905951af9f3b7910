-- with: nutrient_cells
SELECT * EXCLUDE (total), ((20000 * recipes_below + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS pct_below
FROM (
    SELECT recipe_id, nutrient, nutrient_value,
        rank() OVER (PARTITION BY nutrient ORDER BY nutrient_value) - 1 AS recipes_below,
        count(*) OVER (PARTITION BY nutrient) AS total
    FROM nutrient_cells
    WHERE nutrient_value IS NOT NULL
)
