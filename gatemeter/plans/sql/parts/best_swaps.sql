-- The swap to the cheapest replacement of each model in each category.
SELECT * FROM ($swaps)
QUALIFY row_number() OVER (
    PARTITION BY category, current_model ORDER BY y.cost, y.quality DESC, recommended_model
) = 1
