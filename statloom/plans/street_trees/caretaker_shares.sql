SELECT *, n / sum(n) OVER (PARTITION BY legal_status) AS percent_legal
FROM (
    SELECT legal_status, caretaker, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY caretaker)::BIGINT AS caretaker_count
    FROM street_trees_clean
    GROUP BY legal_status, caretaker
)
WHERE caretaker_count > 50
