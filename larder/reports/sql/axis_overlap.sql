-- with: records
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY axis_seq) AS recipes
    FROM (SELECT DISTINCT axis_seq, recipe_id FROM records WHERE recipe_id IS NOT NULL)
)
SELECT a.axis_seq AS axis_a, b.axis_seq AS axis_b, a.recipes AS recipes_a, b.recipes AS recipes_b,
    count(*) AS shared_recipes,
    count(*) / (a.recipes + b.recipes - count(*)) AS jaccard
FROM members a JOIN members b ON a.recipe_id = b.recipe_id AND a.axis_seq < b.axis_seq
GROUP BY 1, 2, 3, 4
