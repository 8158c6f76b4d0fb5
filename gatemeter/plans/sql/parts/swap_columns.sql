-- The two models of a swap from x to y, and its effects.
x.model AS current_model,
y.model AS recommended_model,
y.quality - x.quality AS quality_impact,
x.billed AS affected_requests,
(x.cost - y.cost) * x.billed AS potential_savings
