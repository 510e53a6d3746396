WITH lines AS (SELECT DISTINCT book_id, line_no, text FROM book_lines),
titles AS (
    SELECT book_id, (row_number() OVER (PARTITION BY book_id ORDER BY line_no) - 7)::INT AS title_no,
           line_no, upper(trim(regexp_replace(text, '[\t-\r\x{85}\p{Z}]+', ' ', 'g'))) AS title
    FROM lines
    QUALIFY title_no BETWEEN 1 AND 12
)
SELECT t.*, count(l.text) AS n_headings, min(l.line_no) AS first_heading
FROM titles t LEFT JOIN lines l ON t.book_id = l.book_id AND nullif(t.title, '') = l.text
GROUP BY ALL
