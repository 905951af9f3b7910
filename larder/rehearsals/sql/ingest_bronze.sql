-- with: appended_recipes
SELECT recipe_id, title, cuisines, diets, COLUMNS('_(kcal|g|mg)$'), instructions_raw, extended_ingredients,
    cuisine_filter, batch_id, extracted_at
FROM appended_recipes
