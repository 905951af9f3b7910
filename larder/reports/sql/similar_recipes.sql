WITH links AS (
    SELECT recipe_id, ingredient_id, count(*) OVER (PARTITION BY recipe_id) AS size
    FROM recipe_ingredients
    QUALIFY size >= 5
)
SELECT a.recipe_id AS recipe_a, b.recipe_id AS recipe_b, count(*) AS shared_count,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM links a JOIN links b ON a.ingredient_id = b.ingredient_id AND a.recipe_id < b.recipe_id
GROUP BY a.recipe_id, b.recipe_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
