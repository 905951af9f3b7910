SELECT * EXCLUDE (page),
    CASE WHEN verdict = 'ok' THEN json_extract(page, '$.results[*]') END AS results
FROM (
    SELECT *,
        CASE
            WHEN http_status = 402 THEN 'quota'
            WHEN http_status < 400 AND json_type(page) = 'OBJECT'
                THEN if(coalesce((page ->> 'code')::DOUBLE, 200) = 200, 'ok', 'api_error')
        END AS verdict
    FROM (SELECT DISTINCT * EXCLUDE (body), if(json_valid(body), body, NULL) AS page FROM api_responses)
)
