-- with: nutrient_cells
WITH ranked AS (
    SELECT recipe_id, nutrient,
        rank() OVER (PARTITION BY nutrient ORDER BY nutrient_value)
            + (count(*) OVER (PARTITION BY nutrient, nutrient_value) - 1) / 2 AS mean_rank
    FROM (FROM nutrient_cells QUALIFY count(nutrient_value) OVER (PARTITION BY recipe_id) = 8)
), labels AS (
    FROM unnest(['calories', 'protein', 'fat', 'carbs', 'fiber', 'sugar', 'sodium', 'iron'])
        WITH ORDINALITY AS listed (label, place)
)
SELECT first.label AS nutrient_a, second.label AS nutrient_b, count(b.recipe_id) AS recipe_count,
    covar_pop(a.mean_rank, b.mean_rank) / nullif(stddev_pop(a.mean_rank) * stddev_pop(b.mean_rank), 0) AS correlation
FROM labels AS first
JOIN labels AS second ON first.place < second.place
LEFT JOIN ranked a ON a.nutrient = first.label
LEFT JOIN ranked b ON b.nutrient = second.label AND b.recipe_id = a.recipe_id
GROUP BY 1, 2
