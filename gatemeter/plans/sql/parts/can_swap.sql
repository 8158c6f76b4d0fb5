-- Whether model x can swap to model y.
x.cost > y.cost AND x.cost - y.cost > 5e-3 AND abs(x.quality - y.quality) < 3e-1
