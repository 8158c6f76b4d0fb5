$category_stats
