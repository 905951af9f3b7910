-- with: records
SELECT * EXCLUDE (entries, names),
    list_aggregate(json_extract_string(record, '$.cuisines[*]'), 'string_agg', ', ') AS cuisines,
    list_aggregate(json_extract_string(record, '$.diets[*]'), 'string_agg', ', ') AS diets,
    entries[list_position(names, 'calories')].amount AS calories_kcal,
    entries[list_position(names, 'protein')].amount AS protein_g,
    entries[list_position(names, 'fat')].amount AS fat_g,
    entries[list_position(names, 'carbohydrates')].amount AS carbs_g,
    entries[list_position(names, 'fiber')].amount AS fiber_g,
    entries[list_position(names, 'sugar')].amount AS sugar_g,
    entries[list_position(names, 'sodium')].amount AS sodium_mg,
    entries[list_position(names, 'iron')].amount AS iron_mg,
    coalesce(record ->> 'analyzedInstructions', '[]') AS instructions_raw,
    coalesce(record ->> 'extendedIngredients', '[]') AS extended_ingredients
FROM (
    SELECT *,
        from_json(record -> '$.nutrition.nutrients', '[{"name": "VARCHAR", "amount": "DECIMAL(18,6)"}]') AS entries,
        list_transform(entries, lambda entry: lower(entry.name)) AS names
    FROM records
)
