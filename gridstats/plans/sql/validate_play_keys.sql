-- Number of rows breaking each key rule the rollups rely on (0 when the rule holds).
SELECT 'play_key_repeat' AS rule, 'play' AS table_name,
       CAST((SELECT COALESCE(SUM(n - 1), 0) FROM (SELECT COUNT(*) AS n FROM play GROUP BY gsis_id, play_id) t)
            AS BIGINT) AS violations
UNION ALL SELECT 'agg_key_repeat', 'agg_play',
       CAST((SELECT COALESCE(SUM(n - 1), 0)
             FROM (SELECT COUNT(*) AS n FROM agg_play GROUP BY gsis_id, drive_id, play_id) t) AS BIGINT)
UNION ALL SELECT 'player_play_exact_repeat', 'play_player',
       CAST((SELECT COUNT(*) FROM play_player) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM play_player) d)
            AS BIGINT)
UNION ALL SELECT 'player_play_no_play', 'play_player',
       CAST((SELECT COUNT(*) FROM play_player x WHERE NOT EXISTS (
               SELECT 1 FROM play p WHERE p.gsis_id = x.gsis_id AND p.play_id = x.play_id)) AS BIGINT)
UNION ALL SELECT 'play_no_agg', 'play',
       CAST((SELECT COUNT(*) FROM play p WHERE NOT EXISTS (
               SELECT 1 FROM agg_play a
               WHERE a.gsis_id = p.gsis_id AND a.drive_id = p.drive_id AND a.play_id = p.play_id)) AS BIGINT)
UNION ALL SELECT 'play_no_game', 'play',
       CAST((SELECT COUNT(*) FROM play p WHERE NOT EXISTS (
               SELECT 1 FROM game g WHERE g.gsis_id = p.gsis_id)) AS BIGINT)
UNION ALL SELECT 'player_play_no_player', 'play_player',
       CAST((SELECT COUNT(*) FROM play_player x WHERE NOT EXISTS (
               SELECT 1 FROM player r WHERE r.player_id = x.player_id)) AS BIGINT)
