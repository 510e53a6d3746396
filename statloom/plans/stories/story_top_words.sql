SELECT book_id, story,
       row_number() OVER (PARTITION BY book_id, story ORDER BY n DESC, word)::INT AS place,
       word, n, tf_idf
FROM story_tf_idf
QUALIFY place <= 10
