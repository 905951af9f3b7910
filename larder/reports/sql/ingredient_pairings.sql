-- with: named_ingredients
WITH links AS (
    SELECT recipe_id, ingredient_name AS name, count(*) OVER (PARTITION BY ingredient_name) AS uses
    FROM named_ingredients
    WHERE ingredient_name <> 'salt'
)
SELECT a.name AS ingredient_a, b.name AS ingredient_b, count(*) AS recipe_count, a.uses AS count_a, b.uses AS count_b,
    count(*) * (SELECT count(DISTINCT recipe_id) FROM named_ingredients) / (a.uses * b.uses) AS lift
FROM links a JOIN links b ON a.recipe_id = b.recipe_id AND a.name < b.name
GROUP BY a.name, b.name, a.uses, b.uses
HAVING count(*) >= 5
