WITH rules(category, keywords) AS (
    VALUES
        ('code_generation', ['write', 'create', 'generate', 'function', 'class']),
        ('code_debugging', ['fix', 'debug', 'error', 'bug']),
        ('explanation', ['explain', 'what is', 'how does']),
        ('translation', ['translate', 'translation']),
        ('summarization', ['summarize', 'summary']),
        ('writing', ['write', 'draft', 'compose', 'email', 'letter']),
        ('analysis', ['analyze', 'analysis', 'sentiment']),
        ('comparison', ['compare', 'difference', 'vs', 'versus'])
)
SELECT
    k.category,
    keyword,
    count(lowered) AS match_count,
    count(*) FILTER (p.category <> k.category) AS overruled_count,
    count(*) FILTER (
        NOT (' ' || lowered || ' ') GLOB ('*[!a-z]' || keyword || '[!a-z]*')
    ) AS inside_word_count
FROM (SELECT category, unnest(keywords) AS keyword FROM rules) k
LEFT JOIN ($featured) p ON contains(lowered, keyword)
GROUP BY k.category, keyword
