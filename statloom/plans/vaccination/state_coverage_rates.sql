SELECT *, row_number() OVER (ORDER BY rate, state NULLS LAST)::INT AS place
FROM (
    SELECT state, count(*) AS n_schools, count(*) FILTER (mmr > 95) AS n_above,
           n_above / n_schools AS rate
    FROM schools
    WHERE isfinite(mmr) AND mmr > 0
    GROUP BY state
)
