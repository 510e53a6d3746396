WITH seasons AS (
    SELECT DISTINCT team_name, season_year, margin_of_victory AS x, playoffs
    FROM attendance_with_standings
    WHERE isfinite(margin_of_victory)
),
placed AS (
    SELECT *, if(hi = lo, 1, least(floor(30 * (x - lo) / (hi - lo)) + 1, 30)) AS own_bin,
           unnest(range(1, 31))::INT AS bin
    FROM (SELECT *, min(x) OVER () AS lo, max(x) OVER () AS hi FROM seasons)
)
SELECT playoffs, bin, round(lo + (bin - 1) * (hi - lo) / 30, 9) AS bin_start,
       round(lo + bin * (hi - lo) / 30, 9) AS bin_end, count(*) FILTER (bin = own_bin) AS n
FROM placed
GROUP BY ALL
