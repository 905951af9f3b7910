WITH texts AS (
    SELECT recipe_id, title,
        regexp_extract_all(lower(concat_ws(' ', title, instructions_text)), '[\pL\p{Nd}]+') AS words
    FROM silver_recipes
), terms AS (
    SELECT recipe_id, title, term,
        len(list_filter(words, lambda word: word = term)) AS hits,
        len(words) / avg(len(words)) OVER () AS relative_length,
        count(*) OVER (PARTITION BY term) AS total,
        count(*) FILTER (list_contains(words, term)) OVER (PARTITION BY term) AS holders
    FROM texts, unnest(['crisp', 'garlic', 'skewers']) AS search (term)
), scores AS (
    SELECT recipe_id, title,
        sum(
            ln(1 + (total - holders + 0.5) / (holders + 0.5))
            * 2.2 * hits / (hits + 1.2 * (0.25 + 0.75 * relative_length))
        ) AS score
    FROM terms
    WHERE hits > 0
    GROUP BY recipe_id, title
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, recipe_id) AS rank, * FROM scores QUALIFY rank <= 20
