-- with: loads
WITH pieces AS (
    SELECT recipe_id, loaded_at, tag_kind, trim(unnest(list), spaces) AS piece, generate_subscripts(list, 1) AS place
    FROM (
        SELECT *, unnest(['cuisine', 'diet']) AS tag_kind, string_split(unnest([cuisines, diets]), ',') AS list
        FROM loads, white_space
    )
), tags AS (
    SELECT *,
        if(tag_kind = 'diet', lower(piece), array_to_string(list_transform(
            string_split(piece, ''),
            lambda letter, i: if(i > 1 AND regexp_matches(piece[i - 1], '\pL'), lower(letter), upper(letter))
        ), '')) AS tag
    FROM pieces
    WHERE piece <> ''
)
SELECT recipe_id, loaded_at, tag_kind, tag,
    row_number() OVER (PARTITION BY recipe_id, loaded_at, tag_kind ORDER BY min(place))::INT - 1 AS tag_index
FROM tags
GROUP BY recipe_id, loaded_at, tag_kind, tag
