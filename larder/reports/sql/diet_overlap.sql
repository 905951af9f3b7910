-- with: named_diets
SELECT a.diet_name AS diet_a, b.diet_name AS diet_b, recipes_a, count(*) AS shared_recipes,
    ((20000 * count(*) + recipes_a) // (2 * recipes_a) * 0.01)::DECIMAL(5, 2) AS overlap_pct
FROM (SELECT *, count(*) OVER (PARTITION BY diet_name) AS recipes_a FROM named_diets) a
JOIN named_diets b ON a.recipe_id = b.recipe_id AND a.diet_name <> b.diet_name
GROUP BY 1, 2, 3
