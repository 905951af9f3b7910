-- with: loads, flatten_instructions
SELECT recipe_id, loaded_at, batch_id, trim(title, spaces) AS title, instructions_text,
    round_even(COLUMNS('_(kcal|g|mg)$'), 1)::DECIMAL(14, 1)
FROM loads JOIN flatten_instructions USING (recipe_id, loaded_at), white_space
WHERE is_valid
