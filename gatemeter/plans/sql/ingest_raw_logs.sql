SELECT request_id, timestamp, user_id, cost, model, user_agent, input_tokens, output_tokens
FROM ($entries)
WHERE is_valid
