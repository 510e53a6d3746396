SELECT title,
       regexp_replace(regexp_replace(lower(title), '\pP|\p{Nd}|parts |part |the |and', '', 'g'),
                      '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS episode_key
FROM (SELECT title FROM episode_ratings UNION SELECT episode_name FROM episode_lines)
