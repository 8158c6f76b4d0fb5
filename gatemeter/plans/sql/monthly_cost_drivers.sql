WITH months AS (
    SELECT model, month_start, count(*) AS n, sum(tokens)::DOUBLE AS t, sum(cost) AS c
    FROM ($logs)
    WHERE cost IS NOT NULL
    GROUP BY ALL
    HAVING t > 0
), effects AS (
    SELECT
        model,
        m.month_start,
        p.c AS previous_cost,
        m.c AS total_cost,
        (m.n - p.n) * p.c / p.n AS volume,
        (m.t - m.n * p.t / p.n) * p.c / p.t AS size,
        m.c - m.t * p.c / p.t AS price
    FROM months m JOIN months p USING (model)
    WHERE m.month_start = p.month_start + INTERVAL 1 MONTH
)
SELECT
    model,
    month_start,
    previous_cost,
    total_cost,
    if(abs(volume) < 1e-9, 0, volume) AS volume_effect,
    if(abs(size) < 1e-9, 0, size) AS size_effect,
    if(abs(price) < 1e-9, 0, price) AS price_effect
FROM effects
