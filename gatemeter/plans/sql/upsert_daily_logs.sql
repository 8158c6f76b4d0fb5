WITH stored AS ($logs), latest AS ($latest_entries)
SELECT
    request_id, e.timestamp, e.user_id, e.cost, e.model, e.user_agent, e.input_tokens,
    e.output_tokens, query_category, status, quality_score,
    if(stored.request_id IS NULL, 'inserted', 'updated') AS outcome
FROM latest e LEFT JOIN stored USING (request_id)
UNION ALL
SELECT
    request_id, timestamp, user_id, cost, model, user_agent, input_tokens,
    output_tokens, query_category, status, quality_score, 'kept'
FROM stored ANTI JOIN latest USING (request_id)
