-- with: recipe_region, named_ingredients
WITH uses AS (FROM recipe_region JOIN named_ingredients USING (recipe_id))
SELECT region,
    row_number() OVER (
        PARTITION BY region ORDER BY recipe_count / overall_count DESC, recipe_count DESC, ingredient_name
    ) AS rank,
    ingredient_name, recipe_count, overall_count,
    (recipe_count / region_total) / (overall_count / (SELECT count(DISTINCT recipe_id) FROM recipe_region)) AS lift
FROM (SELECT region, ingredient_name, count(*) AS recipe_count FROM uses GROUP BY 1, 2)
JOIN (SELECT ingredient_name, count(DISTINCT recipe_id) AS overall_count FROM uses GROUP BY 1) USING (ingredient_name)
JOIN (SELECT region, count(*) AS region_total FROM recipe_region GROUP BY 1) USING (region)
WHERE recipe_count >= 3 AND 100 * recipe_count >= region_total
QUALIFY rank <= 5
