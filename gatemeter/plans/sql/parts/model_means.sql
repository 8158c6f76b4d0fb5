-- The aggregates by which two models are compared.
avg(cost) AS cost, avg(quality_score) AS quality, count(cost) AS billed
