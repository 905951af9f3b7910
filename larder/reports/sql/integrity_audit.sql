WITH keyed AS (
    SELECT 'bronze_recipes' AS table_name, [recipe_id]::VARCHAR AS key, recipe_id IS NULL OR batch_id IS NULL AS gap
    FROM bronze_recipes
    UNION ALL SELECT 'silver_recipes', [recipe_id]::VARCHAR, recipe_id IS NULL OR title IS NULL FROM silver_recipes
    UNION ALL SELECT 'dim_cuisines', cuisine_name, cuisine_name IS NULL OR cuisine_id IS NULL FROM dim_cuisines
    UNION ALL SELECT 'dim_diets', diet_name, diet_name IS NULL OR diet_id IS NULL FROM dim_diets
    UNION ALL SELECT 'dim_ingredients', ingredient_name, ingredient_name IS NULL OR ingredient_id IS NULL
    FROM dim_ingredients
), links AS (
    SELECT 'recipe_cuisines' AS table_name, recipe_id, l.cuisine_id AS other_id,
        EXISTS (FROM dim_cuisines d WHERE d.cuisine_id = l.cuisine_id) AS known
    FROM recipe_cuisines l
    UNION ALL
    SELECT 'recipe_diets', recipe_id, diet_id, EXISTS (FROM dim_diets d WHERE d.diet_id = l.diet_id)
    FROM recipe_diets l
    UNION ALL
    SELECT 'recipe_ingredients', recipe_id, ingredient_id,
        EXISTS (FROM dim_ingredients d WHERE d.ingredient_id = l.ingredient_id)
    FROM recipe_ingredients l
), all_rows AS (
    FROM keyed
    UNION ALL SELECT table_name, [recipe_id, other_id]::VARCHAR, recipe_id IS NULL OR other_id IS NULL FROM links
), findings AS (
    SELECT table_name, 'duplicate_key' AS check_name FROM all_rows GROUP BY table_name, key HAVING count(*) > 1
    UNION ALL SELECT table_name, 'null_required' FROM all_rows WHERE gap
    UNION ALL SELECT table_name, 'orphan_recipe' FROM links ANTI JOIN silver_recipes USING (recipe_id)
    UNION ALL SELECT table_name, 'orphan_dimension' FROM links WHERE NOT known
    UNION ALL SELECT 'bronze_recipes', 'orphan_batch' FROM bronze_recipes ANTI JOIN crawl_batches USING (batch_id)
), checks AS (
    SELECT table_name, check_name
    FROM unnest([
        'bronze_recipes', 'silver_recipes', 'dim_cuisines', 'dim_diets', 'dim_ingredients',
        'recipe_cuisines', 'recipe_diets', 'recipe_ingredients'
    ]) AS tables (table_name),
    unnest(['duplicate_key', 'null_required', 'orphan_recipe', 'orphan_dimension']) AS kinds (check_name)
    WHERE starts_with(table_name, 'recipe_') OR NOT starts_with(check_name, 'orphan_')
    UNION ALL SELECT 'bronze_recipes', 'orphan_batch'
)
SELECT table_name, check_name, count(findings.check_name) AS violations
FROM checks LEFT JOIN findings USING (table_name, check_name)
GROUP BY table_name, check_name
