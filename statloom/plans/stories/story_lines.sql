WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines WHERE text <> ''),
titles AS (
    SELECT book_id,
           upper(trim(regexp_replace(text, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS story,
           (min(line_no) - 7)::INT AS story_no
    FROM lines
    WHERE line_no BETWEEN 8 AND 19
    GROUP BY ALL
),
filled AS (
    SELECT l.*, last_value(t.story IGNORE NULLS) OVER book AS story
    FROM lines l LEFT JOIN titles t ON l.book_id = t.book_id AND l.text = t.story
    WINDOW book AS (PARTITION BY l.book_id ORDER BY l.line_no)
)
SELECT book_id, line_no, story, story_no,
       row_number() OVER (PARTITION BY book_id ORDER BY line_no) AS kept_no, text
FROM filled JOIN titles USING (book_id, story)
