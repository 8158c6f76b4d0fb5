-- The complexity level of query_category.
CASE
    WHEN query_category = 'translation' THEN 'low'
    WHEN query_category IN ('explanation', 'analysis') THEN 'high'
    WHEN query_category IN (
        'code_generation', 'code_debugging', 'summarization', 'writing', 'comparison'
    ) THEN 'medium'
END
