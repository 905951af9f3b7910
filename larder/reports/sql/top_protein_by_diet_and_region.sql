-- with: recipe_region, named_diets
SELECT diet_name, region,
    row_number() OVER (PARTITION BY diet_name, region ORDER BY density DESC, recipe_id) AS rank,
    recipe_id, title, density::DECIMAL(18, 2) AS protein_per_100_kcal
FROM (
    SELECT *,
        (20000 * (protein_g * 10)::HUGEINT + sign(protein_g) * (calories_kcal * 10)::HUGEINT)
            // (calories_kcal * 20)::HUGEINT * 0.01 AS density
    FROM silver_recipes
    WHERE protein_g IS NOT NULL AND calories_kcal > 0
)
JOIN recipe_region USING (recipe_id)
JOIN named_diets USING (recipe_id)
QUALIFY rank <= 5
