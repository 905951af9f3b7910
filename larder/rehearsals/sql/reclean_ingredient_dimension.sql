-- with: cleaned_names, named_ingredients
SELECT recipe_id, clean_name AS ingredient_name,
    first(amount ORDER BY ingredient_id) AS amount, first(unit ORDER BY ingredient_id) AS unit,
    count(*) AS merged_links
FROM named_ingredients links JOIN cleaned_names ON raw_name = links.ingredient_name
WHERE clean_name IS NOT NULL
GROUP BY recipe_id, clean_name
