-- Plays of one season and season type, of one week or all, with their game and, as a struct, their counters.
SELECT play.*, agg_play AS counters, season_year AS year, week, season_type, home_team, away_team
FROM game
JOIN play USING (gsis_id)
JOIN agg_play USING (gsis_id, drive_id, play_id)
WHERE season_year = {year} AND season_type = '{season_type}' AND {week} IN (0, week)
