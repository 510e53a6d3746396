WITH tokens AS (
    SELECT source,
           unnest(regexp_extract_all(lower(text), '[\pL\pM\pN_]+(?:[''’][\pL\pM\pN_]+)*')) AS word
    FROM documents
    WHERE source IS NOT NULL
),
counts AS (
    SELECT source, word, count(*) AS n
    FROM tokens
    WHERE word NOT IN (SELECT entry FROM lookups WHERE list_name = 'stop_word')
    GROUP BY ALL
),
weights AS (
    SELECT *, n / sum(n) OVER (PARTITION BY source)
              * ln((SELECT count(DISTINCT source) FROM counts)
                   / count(*) OVER (PARTITION BY word)) AS tf_idf
    FROM counts
)
SELECT source,
       row_number() OVER (PARTITION BY source ORDER BY round(tf_idf, 12) DESC, word)::INT AS place,
       word, n, tf_idf
FROM weights
QUALIFY place <= 10
