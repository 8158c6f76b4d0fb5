SELECT
    category,
    current_model,
    recommended_model,
    x.ratings AS current_ratings,
    y.ratings AS recommended_ratings,
    quality_impact,
    1.96 * sqrt(x.variance / x.ratings + y.variance / y.ratings) AS margin,
    coalesce(quality_impact - margin > -3e-1, false) AS is_safe
FROM ($swaps)
