WITH counts AS (
    SELECT column_name, x, count(*) AS n, count(x) AS filled
    FROM street_trees
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (
        legal_status, species, address, site_info, caretaker, plot_size
    ))
    GROUP BY ALL
)
SELECT column_name, sum(n - filled)::BIGINT AS n_missing, sum(filled) / sum(n) AS complete_rate,
       sum(if(x = '', n, 0))::BIGINT AS n_empty, count(x) AS n_unique,
       min(length(x))::INT AS min_length, max(length(x))::INT AS max_length,
       coalesce(list(x ORDER BY n DESC, x) FILTER (filled > 0), [])[:4] AS top_values,
       coalesce(list(n ORDER BY n DESC, x) FILTER (filled > 0), [])[:4] AS top_counts
FROM counts
GROUP BY column_name
