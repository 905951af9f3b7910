SELECT recipe_id,
    unnest(['calories', 'protein', 'fat', 'carbs', 'fiber', 'sugar', 'sodium', 'iron']) AS nutrient,
    unnest([calories_kcal, protein_g, fat_g, carbs_g, fiber_g, sugar_g, sodium_mg, iron_mg]) AS nutrient_value,
    unnest(range(8)) AS nutrient_order
FROM silver_recipes
