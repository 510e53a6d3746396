WITH majors AS (
    SELECT speaker FROM episode_lines WHERE speaker IS NOT NULL GROUP BY ALL HAVING count(*) > 800
),
counts AS (
    SELECT episode_key, speaker, count(*) AS n
    FROM keyed_lines JOIN majors USING (speaker)
    GROUP BY ALL
)
SELECT episode_key, m.speaker, max(if(c.speaker = m.speaker, n, 0)) AS n_lines
FROM counts c, majors m
GROUP BY ALL
