SELECT string_agg(chr(code::INT), '') AS spaces
FROM range(1, 12289) AS codes (code)
WHERE regexp_matches(chr(code::INT), '[\s\v\x85\pZ]')
