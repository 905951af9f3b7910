-- with: latest_loads, normalize_tags, stored_names
SELECT recipe_id, tag_kind, tag, true AS replaced
FROM normalize_tags SEMI JOIN latest_loads USING (recipe_id, loaded_at)
WHERE tag_kind = 'diet' OR tag IN (SELECT cuisine_name FROM dim_cuisines)
UNION ALL
SELECT recipe_id, kind, name, false
FROM stored_names ANTI JOIN latest_loads USING (recipe_id)
WHERE kind <> 'ingredient'
