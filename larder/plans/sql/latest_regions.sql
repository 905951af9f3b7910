-- with: latest_loads, normalize_tags
SELECT DISTINCT recipe_id, loaded_at, region
FROM normalize_tags SEMI JOIN latest_loads USING (recipe_id, loaded_at) JOIN dim_cuisines ON cuisine_name = tag
WHERE tag_kind = 'cuisine' AND region IS NOT NULL
