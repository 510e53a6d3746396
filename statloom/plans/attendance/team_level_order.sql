SELECT team_name, count(*) AS n, median(weekly_attendance) AS median_attendance,
       row_number() OVER (ORDER BY median(weekly_attendance), team_name)::INT AS level_no
FROM attendance
WHERE team_name IS NOT NULL AND isfinite(weekly_attendance)
GROUP BY team_name
