WITH numbered AS (SELECT *, (dense_rank() OVER (ORDER BY word) - 1)::INT AS id FROM story_tf_idf)
SELECT book_id, story, (SELECT max(id) + 1 FROM numbered) AS vocabulary_size,
       list(id ORDER BY id) AS term_ids, list(n ORDER BY id) AS counts
FROM numbered
GROUP BY book_id, story
