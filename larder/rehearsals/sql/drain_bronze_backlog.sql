-- with: loads, load_links
WITH numbered AS (
    SELECT recipe_id, loaded_at, is_valid, (row_number() OVER (ORDER BY loaded_at, recipe_id) - 1) // 500 + 1 AS batch_number
    FROM loads
    WHERE loaded_at > TIMESTAMPTZ '2025-07-01 00:00:00+00'
), merged AS (
    SELECT batch_number, recipe_id, max(loaded_at) AS loaded_at,
        batch_number > min(batch_number) OVER (PARTITION BY recipe_id)
            OR recipe_id IN (SELECT recipe_id FROM silver_recipes) AS known
    FROM numbered
    WHERE is_valid
    GROUP BY batch_number, recipe_id
), linked AS (
    SELECT batch_number, kind FROM merged JOIN load_links USING (recipe_id, loaded_at)
)
SELECT batch_number, count(*) AS rows_read, count(*) FILTER (NOT is_valid) AS rows_skipped,
    (SELECT count(*) FROM merged m WHERE m.batch_number = n.batch_number AND NOT known) AS recipes_inserted,
    (SELECT count(*) FROM merged m WHERE m.batch_number = n.batch_number AND known) AS recipes_updated,
    (SELECT count(*) FROM linked l WHERE l.batch_number = n.batch_number AND kind = 'cuisine') AS cuisine_links,
    (SELECT count(*) FROM linked l WHERE l.batch_number = n.batch_number AND kind = 'diet') AS diet_links,
    (SELECT count(*) FROM linked l WHERE l.batch_number = n.batch_number AND kind = 'ingredient') AS ingredient_links,
    max(loaded_at) AS last_loaded_at, last(recipe_id ORDER BY loaded_at, recipe_id) AS last_recipe_id
FROM numbered n
GROUP BY batch_number
