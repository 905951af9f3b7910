SELECT cuisine_name, count(*) AS recipe_count,
    avg(4 * protein_g::DOUBLE / energy) AS protein_share,
    avg(9 * fat_g::DOUBLE / energy) AS fat_share,
    avg(4 * carbs_g::DOUBLE / energy) AS carbs_share
FROM (SELECT *, 4 * protein_g + 9 * fat_g + 4 * carbs_g AS energy FROM silver_recipes)
JOIN (SELECT DISTINCT * FROM recipe_cuisines) USING (recipe_id)
JOIN dim_cuisines USING (cuisine_id)
WHERE energy > 0
GROUP BY cuisine_name
