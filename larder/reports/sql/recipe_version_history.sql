-- with: cleaned_loads
WITH marked AS (
    SELECT recipe_id, loaded_at,
        struct_pack(title, calories_kcal, protein_g, fat_g, carbs_g, fiber_g, sugar_g, sodium_mg, iron_mg) AS state,
        state IS DISTINCT FROM lag(state) OVER (PARTITION BY recipe_id ORDER BY loaded_at) AS changed
    FROM cleaned_loads
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY recipe_id ORDER BY loaded_at)::INT AS version_number
    FROM marked
), versions AS (
    SELECT recipe_id, version_number, state, min(loaded_at) AS valid_from, count(*) AS load_count
    FROM numbered
    GROUP BY recipe_id, version_number, state
)
SELECT recipe_id, version_number, state.*, valid_from,
    lead(valid_from) OVER (PARTITION BY recipe_id ORDER BY version_number) AS valid_to, load_count
FROM versions
