WITH recipes AS (
    SELECT recipe_id, list_sort(list(DISTINCT ingredient_name)) AS names
    FROM recipe_ingredients JOIN dim_ingredients USING (ingredient_id)
    GROUP BY recipe_id
    HAVING len(names) >= 5
), options AS (
    SELECT recipe_id, name, list_filter(names, lambda other: other <> name) AS base
    FROM (SELECT *, unnest(names) AS name FROM recipes)
), swaps AS (
    SELECT a.name AS ingredient_a, b.name AS ingredient_b, count(DISTINCT base) AS base_count, count(*) AS recipe_pairs
    FROM options a JOIN options b USING (base)
    WHERE a.name < b.name
    GROUP BY ALL
), together AS (
    SELECT a.name AS ingredient_a, b.name AS ingredient_b, count(*) AS recipes
    FROM options a JOIN options b USING (recipe_id)
    GROUP BY ALL
)
SELECT swaps.*, coalesce(recipes, 0) AS together_count
FROM swaps LEFT JOIN together USING (ingredient_a, ingredient_b)
