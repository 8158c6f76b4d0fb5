SELECT query_id, query_category, $category_level AS complexity FROM prompt_pool
