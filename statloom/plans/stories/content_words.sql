SELECT *
FROM book_tokens
WHERE word NOT IN (SELECT entry FROM lookups WHERE list_name = 'stop_word')
