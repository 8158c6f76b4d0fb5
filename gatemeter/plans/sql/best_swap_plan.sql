SELECT * EXCLUDE (cost_reduction_pct, x, y) FROM ($best_swaps)
