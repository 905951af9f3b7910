-- with: nutrient_cells, named_ingredients
SELECT nutrient, recipe_id, title, nutrient_value, ingredients, instructions_text,
    row_number() OVER (PARTITION BY nutrient ORDER BY nutrient_value DESC, recipe_id) AS rank
FROM nutrient_cells
JOIN silver_recipes USING (recipe_id)
LEFT JOIN (
    SELECT recipe_id, string_agg(ingredient_name, ', ' ORDER BY ingredient_name) AS ingredients
    FROM named_ingredients
    GROUP BY recipe_id
) USING (recipe_id)
WHERE nutrient_value IS NOT NULL
QUALIFY rank <= 5
