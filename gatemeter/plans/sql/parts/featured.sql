-- The request log with the features of each prompt.
SELECT
    *,
    $lowered AS lowered,
    len(regexp_extract_all(query_text, '[^\t-\r\x1C-\x1F\x85\p{Z}]+'))::INT AS token_count,
    length(query_text)::INT AS char_count,
    contains(query_text, '```') AS has_code_block,
    regexp_matches(query_text, 'https?://') AS has_url,
    list_sum([
        contains(lowered, word)::INT
        FOR word IN ['what', 'why', 'how', 'when', 'where', 'who', 'which']
    ])::INT AS question_words,
    $keyword_category AS category
FROM ($logs)
