SELECT request_id, token_count, char_count, has_code_block, has_url, question_words, category
FROM ($featured)
