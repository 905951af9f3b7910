-- with: named_diets, named_ingredients
SELECT recipe_id, diet_name, string_agg(ingredient_name, ', ' ORDER BY ingredient_name) AS offending_ingredients
FROM named_diets JOIN named_ingredients USING (recipe_id),
    (SELECT ['beef', 'pork', 'lamb', 'chicken', 'bacon', 'ham', 'fish', 'salmon', 'prawns'] AS meat)
WHERE list_has_any(
    regexp_extract_all(lower(ingredient_name), '\pL+'),
    CASE diet_name
        WHEN 'vegetarian' THEN meat
        WHEN 'vegan' THEN meat || ['egg', 'honey', 'cheese', 'butter', 'yogurt']
        WHEN 'gluten free' THEN ['bread', 'pasta', 'barley', 'rye', 'couscous']
    END
)
GROUP BY recipe_id, diet_name
