-- with: flat_records
SELECT *, cuisine AS cuisine_filter, fetched_at AS extracted_at
FROM flat_records ANTI JOIN bronze_recipes USING (recipe_id)
WHERE recipe_id IS NOT NULL AND NOT finished
QUALIFY row_number() OVER (PARTITION BY recipe_id ORDER BY place) = 1
