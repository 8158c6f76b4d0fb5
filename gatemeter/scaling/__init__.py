"""Skew-resistant building blocks for joins, window functions and quantiles."""
