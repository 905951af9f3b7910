-- with: normalize_tags
SELECT tag, count(DISTINCT recipe_id) AS recipe_count, count(DISTINCT recipe_id) FILTER (NOT placed) AS unplaced_recipes
FROM (
    SELECT *, count(cuisine_id) OVER (PARTITION BY recipe_id) > 0 AS placed
    FROM normalize_tags LEFT JOIN dim_cuisines ON tag = cuisine_name
    WHERE tag_kind = 'cuisine'
)
WHERE cuisine_id IS NULL
GROUP BY tag
