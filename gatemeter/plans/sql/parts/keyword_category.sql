-- The first category with a keyword in the lowered text.
CASE
    WHEN regexp_matches(lowered, 'write|create|generate|function|class') THEN 'code_generation'
    WHEN regexp_matches(lowered, 'fix|debug|error|bug') THEN 'code_debugging'
    WHEN regexp_matches(lowered, 'explain|what is|how does') THEN 'explanation'
    WHEN regexp_matches(lowered, 'translate|translation') THEN 'translation'
    WHEN regexp_matches(lowered, 'summarize|summary') THEN 'summarization'
    WHEN regexp_matches(lowered, 'write|draft|compose|email|letter') THEN 'writing'
    WHEN regexp_matches(lowered, 'analyze|analysis|sentiment') THEN 'analysis'
    WHEN regexp_matches(lowered, 'compare|difference|vs|versus') THEN 'comparison'
    WHEN lowered IS NOT NULL THEN 'general_qa'
END
