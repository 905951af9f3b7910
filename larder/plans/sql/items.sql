-- with: loads
SELECT recipe_id, loaded_at, place,
    (item ->> 'id')::BIGINT AS item_id,
    item ->> 'nameClean' AS raw_name,
    (item ->> 'amount')::DOUBLE AS amount,
    item ->> 'unit' AS raw_unit
FROM (
    SELECT recipe_id, loaded_at, unnest(list) AS item, generate_subscripts(list, 1) AS place
    FROM (
        SELECT *, json_extract(if(json_valid(extended_ingredients), extended_ingredients, NULL), '$[*]') AS list
        FROM loads
    )
)
