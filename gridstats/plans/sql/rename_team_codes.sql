-- Rows per (table, column, legacy code) that the default code map rewrites.
WITH code_map(old_code, new_code) AS (VALUES ('GRV', 'GLR'), ('ORB', 'ORC'), ('SVL', 'SLT')),
cells AS (
  SELECT 'game' AS table_name, 'home_team' AS column_name, home_team AS code FROM game
  UNION ALL SELECT 'game', 'away_team', away_team FROM game
  UNION ALL SELECT 'play', 'pos_team', pos_team FROM play
  UNION ALL SELECT 'play_player', 'team', team FROM play_player
)
SELECT table_name, column_name, m.old_code, m.new_code, CAST(COUNT(*) AS BIGINT) AS rows_changed
FROM cells c JOIN code_map m ON c.code = m.old_code
GROUP BY table_name, column_name, m.old_code, m.new_code
