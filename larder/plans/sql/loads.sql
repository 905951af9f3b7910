-- with: white_space
SELECT DISTINCT b.*,
    coalesce(trim(title, spaces), '') = '' AS blank_title,
    NOT blank_title AND coalesce(
        least(calories_kcal, protein_g, fat_g, carbs_g, fiber_g, sugar_g, sodium_mg, iron_mg) >= -0.05, true
    ) AS is_valid
FROM bronze_recipes b, white_space
