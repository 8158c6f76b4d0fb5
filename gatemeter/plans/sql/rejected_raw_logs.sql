WITH entries AS ($entries)
SELECT
    entry_id,
    request_id,
    concat_ws(
        ',',
        if(timestamp IS NULL, 'timestamp', NULL),
        if(user_id IS NULL, 'user_id', NULL),
        if(cost IS NULL, 'cost', NULL),
        if(model IS NULL, 'model', NULL),
        if(input_tokens IS NULL, 'input_tokens', NULL),
        if(output_tokens IS NULL, 'output_tokens', NULL)
    ) AS faulty_fields,
    count(*) AS copies,
    request_id IN (SELECT request_id FROM entries WHERE is_valid) AS has_valid_entry
FROM entries
WHERE NOT is_valid
GROUP BY entry_id, request_id, faulty_fields
