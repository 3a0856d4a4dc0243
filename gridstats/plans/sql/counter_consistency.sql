-- Plays whose counters differ from the sum over their (de-duplicated) player rows.
WITH pp AS (SELECT DISTINCT * FROM play_player),
sums AS (
  SELECT gsis_id, play_id, SUM(rushing_att) AS rushing_att, SUM(rushing_yds) AS rushing_yds,
         SUM(receiving_yds) AS receiving_yds, SUM(receiving_tar) AS receiving_tar
  FROM pp GROUP BY gsis_id, play_id
),
pairs AS (
  SELECT a.gsis_id, a.play_id, 'rushing_att' AS counter, a.rushing_att AS play_value,
         COALESCE(s.rushing_att, 0) AS player_sum
  FROM agg_play a LEFT JOIN sums s ON s.gsis_id = a.gsis_id AND s.play_id = a.play_id
  UNION ALL
  SELECT a.gsis_id, a.play_id, 'rushing_yds', a.rushing_yds, COALESCE(s.rushing_yds, 0)
  FROM agg_play a LEFT JOIN sums s ON s.gsis_id = a.gsis_id AND s.play_id = a.play_id
  UNION ALL
  SELECT a.gsis_id, a.play_id, 'receiving_yds', a.receiving_yds, COALESCE(s.receiving_yds, 0)
  FROM agg_play a LEFT JOIN sums s ON s.gsis_id = a.gsis_id AND s.play_id = a.play_id
  UNION ALL
  SELECT a.gsis_id, a.play_id, 'receiving_tar', a.receiving_tar, COALESCE(s.receiving_tar, 0)
  FROM agg_play a LEFT JOIN sums s ON s.gsis_id = a.gsis_id AND s.play_id = a.play_id
)
SELECT gsis_id, play_id, counter, CAST(play_value AS BIGINT) AS play_value,
       CAST(player_sum AS BIGINT) AS player_sum
FROM pairs
WHERE play_value IS NULL OR play_value <> player_sum
