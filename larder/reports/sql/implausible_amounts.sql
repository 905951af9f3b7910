SELECT recipe_id, ingredient_name, amount, unit, median(amount) OVER alike AS median_amount
FROM recipe_ingredients JOIN dim_ingredients USING (ingredient_id)
WHERE amount > 0 AND isfinite(amount)
WINDOW alike AS (PARTITION BY ingredient_id, unit)
QUALIFY count(*) OVER alike >= 5 AND amount >= 100 * median_amount
