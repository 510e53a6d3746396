SELECT book_id, line_no, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (
    SELECT DISTINCT book_id, line_no,
           regexp_extract_all(lower(text), '[\pL\pM\pN_]+(?:[''’][\pL\pM\pN_]+)*') AS words
    FROM book_lines
)
