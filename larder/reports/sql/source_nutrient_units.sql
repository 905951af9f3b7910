-- with: records
SELECT nutrient_name, unit, count(*) AS entry_count,
    MAP {
        'calories': 'calories_kcal', 'protein': 'protein_g', 'fat': 'fat_g', 'carbohydrates': 'carbs_g',
        'fiber': 'fiber_g', 'sugar': 'sugar_g', 'sodium': 'sodium_mg', 'iron': 'iron_mg'
    }[nutrient_name] AS stored_as
FROM (
    SELECT lower(entry ->> 'name') AS nutrient_name, entry ->> 'unit' AS unit
    FROM (SELECT unnest(json_extract(record, '$.nutrition.nutrients[*]')) AS entry FROM records)
)
WHERE nutrient_name IS NOT NULL
GROUP BY nutrient_name, unit
