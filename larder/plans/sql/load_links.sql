-- with: normalize_tags, extract_recipe_ingredients, seeded_cuisines
SELECT recipe_id, loaded_at, tag_kind AS kind, tag AS name
FROM normalize_tags
WHERE tag_kind = 'diet' OR tag IN (SELECT cuisine_name FROM seeded_cuisines)
UNION ALL
SELECT recipe_id, loaded_at, 'ingredient', ingredient_name FROM extract_recipe_ingredients
