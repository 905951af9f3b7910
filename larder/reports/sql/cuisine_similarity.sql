-- with: named_ingredients
WITH profiles AS (
    SELECT cuisine_name, region, ingredient_id, count(*) AS uses,
        sqrt(sum(count(*) ^ 2) OVER (PARTITION BY cuisine_name)) AS norm
    FROM (SELECT DISTINCT * FROM recipe_cuisines)
    JOIN dim_cuisines USING (cuisine_id)
    JOIN named_ingredients USING (recipe_id)
    WHERE ingredient_name <> 'salt'
    GROUP BY cuisine_name, region, ingredient_id
)
SELECT a.cuisine_name AS cuisine_a, b.cuisine_name AS cuisine_b, count(*) AS shared_ingredients,
    sum(a.uses * b.uses / a.norm / b.norm) AS cosine,
    coalesce(bool_and(a.region = b.region), false) AS same_region
FROM profiles a JOIN profiles b ON a.ingredient_id = b.ingredient_id AND a.cuisine_name < b.cuisine_name
GROUP BY 1, 2
