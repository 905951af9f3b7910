-- with: named_ingredients
SELECT recipe_id, title,
    count(*) FILTER (at_hand) AS have_count,
    count(*) FILTER (NOT at_hand) AS missing_count,
    string_agg(ingredient_name, ', ' ORDER BY ingredient_name) FILTER (NOT at_hand) AS missing_ingredients
FROM silver_recipes
JOIN (
    SELECT *, ingredient_name IN (
        'salt', 'black pepper', 'water', 'olive oil', 'butter', 'onion', 'garlic', 'tomato', 'carrot', 'potato',
        'egg', 'milk', 'flour', 'sugar', 'rice', 'lemon'
    ) AS at_hand
    FROM named_ingredients
) USING (recipe_id)
GROUP BY recipe_id, title
HAVING have_count >= 2 AND missing_count <= 3
