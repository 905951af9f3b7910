-- with: cleaned_loads
SELECT * FROM cleaned_loads QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY recipe_id)
