-- What a store holds of each week after a load, one set of club codes, no repeats and the latest scores.
WITH games AS ({upsert_game_state}),
codes AS (SELECT * FROM (VALUES ('GRV', 'GLR'), ('ORB', 'ORC'), ('SVL', 'SLT')) AS m(old_code, new_code)),
credits AS (
  SELECT DISTINCT p.* REPLACE (COALESCE(new_code, team) AS team) FROM play_player p LEFT JOIN codes ON old_code = team
  WHERE EXISTS (FROM play WHERE play.gsis_id = p.gsis_id AND play.play_id = p.play_id)
),
weeks AS (
  SELECT season_year, season_type, week, COUNT(*) AS games, COUNT(*) FILTER (WHERE finished) AS finished_games,
         CAST(SUM(COALESCE(home_score, 0) + COALESCE(away_score, 0)) AS BIGINT) AS points
  FROM games GROUP BY ALL
),
play_counts AS (SELECT season_year, season_type, week, COUNT(*) AS plays FROM play JOIN game USING (gsis_id) GROUP BY ALL),
credit_counts AS (
  SELECT season_year, season_type, week, COUNT(*) AS player_plays FROM credits JOIN game USING (gsis_id) GROUP BY ALL
)
SELECT season_year, season_type, week, games, finished_games, points,
       COALESCE(plays, 0) AS plays, COALESCE(player_plays, 0) AS player_plays
FROM weeks LEFT JOIN play_counts USING (season_year, season_type, week)
LEFT JOIN credit_counts USING (season_year, season_type, week)
