SELECT episode_key, season, episode, director, writer, speaker
FROM episode_lines JOIN title_keys ON episode_name IS NOT DISTINCT FROM title
