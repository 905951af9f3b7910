-- with: loads
SELECT recipe_id, loaded_at,
    list_aggregate(steps, 'string_agg', ' ') AS instructions_text,
    len(steps)::INT AS step_count
FROM (
    SELECT recipe_id, loaded_at,
        json_extract_string(if(json_valid(instructions_raw), instructions_raw, '[]'), '$[*].steps[*].step') AS texts,
        list_filter(list_transform(texts, lambda text: trim(text, spaces)), lambda text: text <> '') AS steps
    FROM loads, white_space
)
