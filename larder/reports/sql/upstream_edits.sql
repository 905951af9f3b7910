-- with: flat_records
SELECT recipe_id,
    concat_ws(', ',
        if(sent.title IS DISTINCT FROM kept.title, 'title', NULL),
        if(sent.calories_kcal IS DISTINCT FROM kept.calories_kcal, 'calories_kcal', NULL),
        if(sent.protein_g IS DISTINCT FROM kept.protein_g, 'protein_g', NULL),
        if(sent.fat_g IS DISTINCT FROM kept.fat_g, 'fat_g', NULL),
        if(sent.carbs_g IS DISTINCT FROM kept.carbs_g, 'carbs_g', NULL),
        if(sent.fiber_g IS DISTINCT FROM kept.fiber_g, 'fiber_g', NULL),
        if(sent.sugar_g IS DISTINCT FROM kept.sugar_g, 'sugar_g', NULL),
        if(sent.sodium_mg IS DISTINCT FROM kept.sodium_mg, 'sodium_mg', NULL),
        if(sent.iron_mg IS DISTINCT FROM kept.iron_mg, 'iron_mg', NULL)
    ) AS changed_columns,
    fetched_at, loaded_at
FROM (
    FROM flat_records QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY fetched_at DESC, place DESC) = 1
) sent
JOIN (FROM bronze_recipes QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY loaded_at DESC) = 1) kept
    USING (recipe_id)
WHERE changed_columns <> ''
