WITH numbered AS (
    SELECT DISTINCT episode_key,
           try_cast(regexp_extract(COLUMNS(['season', 'episode']), '^ *([+-]?[0-9]*\.?[0-9]*) *$', 1)
                    AS DOUBLE)
    FROM keyed_lines
),
speakers AS (
    SELECT episode_key, list(n_lines ORDER BY speaker) AS speaker_lines
    FROM episode_speaker_counts
    GROUP BY episode_key
),
creators AS (
    SELECT episode_key, list(credited ORDER BY person) AS creator_flags
    FROM episode_creator_flags
    GROUP BY episode_key
)
SELECT rating_id, season, episode, k.episode_key, imdb_rating, speaker_lines, creator_flags
FROM episode_ratings
JOIN episode_title_keys k USING (rating_id)
JOIN numbered n ON k.episode_key IS NOT DISTINCT FROM n.episode_key
JOIN speakers s ON k.episode_key IS NOT DISTINCT FROM s.episode_key
JOIN creators c ON k.episode_key IS NOT DISTINCT FROM c.episode_key
