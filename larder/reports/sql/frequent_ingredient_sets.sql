-- with: named_ingredients
WITH RECURSIVE links AS (
    SELECT *, (SELECT count(DISTINCT recipe_id) FROM named_ingredients) AS total FROM named_ingredients
), grown AS (
    SELECT recipe_id, total, [ingredient_id] AS ids, [ingredient_name] AS names FROM links
    UNION ALL
    SELECT g.recipe_id, g.total, list_append(ids, ingredient_id), list_append(names, ingredient_name)
    FROM grown g JOIN links l ON l.recipe_id = g.recipe_id AND l.ingredient_id > ids[-1]
    WHERE len(ids) < 4
    QUALIFY count(*) OVER (PARTITION BY ids, ingredient_id) >= greatest(5, g.total / 500)
)
SELECT array_to_string(ids, ',') AS ingredient_ids, array_to_string(list_sort(names), ', ') AS ingredients,
    len(ids)::INT AS set_size, count(*) AS recipe_count, count(*) / total AS support
FROM grown
WHERE len(ids) > 1
GROUP BY ids, names, total
