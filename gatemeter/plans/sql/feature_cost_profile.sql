SELECT
    has_code_block,
    has_url,
    question_words,
    count(*) AS request_count,
    avg(char_count) AS avg_chars,
    avg(output_tokens) AS avg_output_tokens,
    coalesce(sum(cost), 0) AS total_cost,
    avg(cost) AS avg_cost,
    avg(quality_score) FILTER (status = 'success') AS avg_quality
FROM ($featured)
WHERE query_text IS NOT NULL
GROUP BY ALL
