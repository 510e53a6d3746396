WITH credits AS (
    SELECT episode_key,
           unnest(list_concat(string_split(director, ';'), string_split(writer, ';'))) AS person
    FROM (SELECT DISTINCT episode_key, director, writer FROM keyed_lines)
),
frequent AS (SELECT person FROM credits GROUP BY person HAVING count(*) > 10)
SELECT episode_key, f.person, max((c.person = f.person)::INT) AS credited
FROM credits c, frequent f
WHERE c.person IN (SELECT person FROM frequent)
GROUP BY ALL
