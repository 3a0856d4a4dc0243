-- Player weeks whose reported sums lack plays that arrived more than the given hours after kick-off.
WITH rows AS (
  SELECT c.player_id, n.full_name, g.season_year, g.season_type, g.week, c.gsis_id, c.play_id,
         p.time_inserted - g.start_time > INTERVAL '{lag_hours} hours' AS late,
         c.rushing_yds, c.receiving_rec, c.receiving_yds, c.rushing_tds + c.receiving_tds AS total_tds
  FROM play_player c JOIN play p ON p.gsis_id = c.gsis_id AND p.play_id = c.play_id AND p.pos_team = c.team
  JOIN agg_play a ON a.gsis_id = p.gsis_id AND a.drive_id = p.drive_id AND a.play_id = p.play_id
  JOIN game g ON g.gsis_id = c.gsis_id JOIN player n ON n.player_id = c.player_id
),
sums AS (
  SELECT player_id, full_name, season_year, season_type, week,
         COUNT(DISTINCT (gsis_id, play_id)) FILTER (WHERE late) AS late_plays,
         CAST(COALESCE(SUM(rushing_yds) FILTER (WHERE NOT late), 0) AS BIGINT) AS rushing_yds_reported,
         CAST(COALESCE(SUM(rushing_yds), 0) AS BIGINT) AS rushing_yds,
         CAST(COALESCE(SUM(receiving_rec) FILTER (WHERE NOT late), 0) AS BIGINT) AS receiving_rec_reported,
         CAST(COALESCE(SUM(receiving_rec), 0) AS BIGINT) AS receiving_rec,
         CAST(COALESCE(SUM(receiving_yds) FILTER (WHERE NOT late), 0) AS BIGINT) AS receiving_yds_reported,
         CAST(COALESCE(SUM(receiving_yds), 0) AS BIGINT) AS receiving_yds,
         CAST(COALESCE(SUM(total_tds) FILTER (WHERE NOT late), 0) AS BIGINT) AS total_tds_reported,
         CAST(COALESCE(SUM(total_tds), 0) AS BIGINT) AS total_tds
  FROM rows GROUP BY ALL
)
SELECT * FROM sums
WHERE (rushing_yds, receiving_rec, receiving_yds, total_tds)
   <> (rushing_yds_reported, receiving_rec_reported, receiving_yds_reported, total_tds_reported)
