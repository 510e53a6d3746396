SELECT attendance_id, standing_id, a.team, a.team_name, a.season_year, week_no, weekly_attendance,
       margin_of_victory, strength_of_schedule, playoffs
FROM attendance a
LEFT JOIN standings s
  ON a.team IS NOT DISTINCT FROM s.team
 AND a.team_name IS NOT DISTINCT FROM s.team_name
 AND a.season_year IS NOT DISTINCT FROM s.season_year
