-- Rows read, stored and quarantined per table when a delivery is loaded.
WITH g AS (SELECT * FROM game WHERE gsis_id IS NOT NULL),
p AS (
  SELECT * FROM play
  WHERE gsis_id IS NOT NULL AND drive_id IS NOT NULL AND play_id IS NOT NULL
    AND gsis_id IN (SELECT gsis_id FROM g)
),
a AS (
  SELECT * FROM agg_play x
  WHERE gsis_id IS NOT NULL AND drive_id IS NOT NULL AND play_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM p WHERE p.gsis_id = x.gsis_id AND p.drive_id = x.drive_id
                AND p.play_id = x.play_id)
),
pp AS (
  SELECT DISTINCT * FROM play_player x
  WHERE gsis_id IS NOT NULL AND play_id IS NOT NULL AND player_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM p WHERE p.gsis_id = x.gsis_id AND p.play_id = x.play_id)
),
counts(table_name, rows_read, rows_written) AS (
  SELECT 'game', (SELECT COUNT(*) FROM game), (SELECT COUNT(*) FROM g)
  UNION ALL SELECT 'play', (SELECT COUNT(*) FROM play), (SELECT COUNT(*) FROM p)
  UNION ALL SELECT 'agg_play', (SELECT COUNT(*) FROM agg_play), (SELECT COUNT(*) FROM a)
  UNION ALL SELECT 'play_player', (SELECT COUNT(*) FROM play_player), (SELECT COUNT(*) FROM pp)
  UNION ALL SELECT 'player', (SELECT COUNT(*) FROM player),
                   (SELECT COUNT(*) FROM player WHERE player_id IS NOT NULL)
  UNION ALL SELECT 'team', (SELECT COUNT(*) FROM team),
                   (SELECT COUNT(*) FROM team WHERE team_id IS NOT NULL)
)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_written AS BIGINT) AS rows_written,
       CAST(rows_read - rows_written AS BIGINT) AS rows_quarantined
FROM counts
