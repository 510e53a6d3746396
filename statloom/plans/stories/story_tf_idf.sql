WITH counts AS (
    SELECT book_id, story, word, count(*) AS n
    FROM story_lines JOIN content_words USING (book_id, line_no)
    WHERE word <> 'orvane'
    GROUP BY ALL
),
weights AS (
    SELECT *, n / sum(n) OVER (PARTITION BY book_id, story) AS tf,
           ln((SELECT count(DISTINCT (book_id, story)) FROM counts)
              / count(*) OVER (PARTITION BY word)) AS idf
    FROM counts
)
SELECT *, tf * idf AS tf_idf FROM weights
