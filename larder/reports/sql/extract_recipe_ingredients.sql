-- with: cleaned_names, normalize_units
SELECT recipe_id, loaded_at, clean_name AS ingredient_name, amount, unit
FROM items JOIN cleaned_names USING (raw_name) LEFT JOIN normalize_units USING (raw_unit)
WHERE item_id <> 0 AND clean_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY recipe_id, loaded_at, clean_name ORDER BY place) = 1
