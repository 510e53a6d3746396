SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS place
FROM story_lines JOIN content_words USING (book_id, line_no)
GROUP BY word
