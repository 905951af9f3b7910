-- with: recipe_region
SELECT region, count(*) AS recipe_count,
    (
        ((abs(sum(COLUMNS('.*_(kcal|g|mg)$'))) * 200)::HUGEINT + count(COLUMNS('.*_(kcal|g|mg)$')))
        // (2 * count(COLUMNS('.*_(kcal|g|mg)$'))) * sign(sum(COLUMNS('.*_(kcal|g|mg)$'))) * 0.01
    )::DECIMAL(16, 2) AS "avg_\0"
FROM recipe_region JOIN silver_recipes USING (recipe_id)
GROUP BY region
