SELECT request_id, model, query_category, cost, latency_ms, quality_score FROM ($scored)
