SELECT rating_id, episode_key,
       EXISTS (SELECT 1 FROM keyed_lines l
               WHERE l.episode_key IS NOT DISTINCT FROM k.episode_key) AS has_script
FROM episode_ratings r JOIN title_keys k ON r.title IS NOT DISTINCT FROM k.title
