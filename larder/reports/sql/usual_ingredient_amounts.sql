-- with: named_ingredients
SELECT ingredient_name, sum(count(*)) OVER (PARTITION BY ingredient_name)::BIGINT AS use_count,
    unit AS usual_unit, count(*) AS unit_count, median(amount) AS median_amount
FROM named_ingredients
WHERE isfinite(amount) AND amount > 0
GROUP BY ingredient_name, unit
QUALIFY row_number() OVER (PARTITION BY ingredient_name ORDER BY count(*) DESC, unit NULLS LAST) = 1
