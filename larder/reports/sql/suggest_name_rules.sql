-- with: cleaned_names
WITH names AS (
    SELECT clean_name AS name, count(*) AS uses FROM items JOIN cleaned_names USING (raw_name) GROUP BY clean_name
)
SELECT rule_kind, phrase,
    sum(uses)::BIGINT AS item_count,
    count(*) AS name_count,
    first(name ORDER BY uses DESC, name) AS example_name
FROM (
    SELECT 'strip_prefix' AS rule_kind, left(whole.name, -length(rest.name)) AS phrase, whole.*
    FROM names whole JOIN names rest ON ends_with(whole.name, ' ' || rest.name) AND rest.uses > whole.uses
    UNION ALL
    SELECT 'cut_from', right(whole.name, -length(rest.name)), whole.*
    FROM names whole JOIN names rest ON starts_with(whole.name, rest.name || ' ') AND rest.uses > whole.uses
)
GROUP BY rule_kind, phrase
HAVING count(*) >= 5
