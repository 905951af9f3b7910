-- with: items
WITH canonical AS (
    SELECT raw_name, spaces, trim(replace(lower(raw_name), '"', ''), spaces) AS name
    FROM (SELECT raw_name FROM items UNION SELECT ingredient_name FROM dim_ingredients), white_space
    WHERE raw_name IS NOT NULL
), unprefixed AS (
    SELECT raw_name, spaces, trim(substr(name, 1 + coalesce((
        SELECT length(arg_min(phrase, rule_id)) FROM name_rules
        WHERE rule_kind = 'strip_prefix' AND starts_with(c.name, phrase)
    ), 0)), spaces) AS name
    FROM canonical c
), cut AS (
    SELECT raw_name, spaces,
        list_reduce([name] || cuts, lambda text, phrase: trim(split_part(text, phrase, 1), spaces)) AS name
    FROM unprefixed,
        (SELECT coalesce(list(phrase ORDER BY rule_id), []) AS cuts FROM name_rules WHERE rule_kind = 'cut_from')
), trimmed AS (
    SELECT raw_name,
        EXISTS (FROM name_rules WHERE rule_kind = 'reject_start' AND starts_with(name, phrase)) OR regexp_matches(
            translate(name, spaces, repeat(' ', length(spaces))),
            '^\p{Nd}|^to +\p{Nd}|^[a-z] |=|-or-| / | \p{Nd}+ *(tbsp|tsp|cup|oz|ml|g|lb)'
        ) AS rejected,
        trim(rtrim(trim(split_part(name, '[', 1), spaces), ')'), spaces) AS unbracketed,
        trim(regexp_replace(unbracketed, '(?s)-[\s\v\x85\pZ].*', ''), spaces) AS undashed,
        trim(regexp_replace(undashed, '-\p{Nd}+[a-z]*$', ''), spaces) AS result
    FROM cut
)
SELECT raw_name,
    CASE
        WHEN NOT rejected AND length(result) BETWEEN 3 AND 60
            AND NOT EXISTS (FROM name_rules WHERE rule_kind = 'reject_phrase' AND contains(result, phrase))
        THEN result
    END AS clean_name
FROM trimmed
