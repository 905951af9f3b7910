-- with: loads
SELECT recipe_id, loaded_at, batch_id, blank_title,
    list_aggregate(list_filter(
        ['calories_kcal', 'protein_g', 'fat_g', 'carbs_g', 'fiber_g', 'sugar_g', 'sodium_mg', 'iron_mg'],
        lambda name, i: [calories_kcal, protein_g, fat_g, carbs_g, fiber_g, sugar_g, sodium_mg, iron_mg][i] < -0.05
    ), 'string_agg', ', ') AS negative_nutrients
FROM loads
WHERE NOT is_valid
