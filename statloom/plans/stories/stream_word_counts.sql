SELECT word, count(*) AS n FROM content_words GROUP BY word
