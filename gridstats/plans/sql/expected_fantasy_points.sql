-- Fantasy points of every player season beside the usual points of its carries and targets.
WITH credits AS (
  SELECT player_id, p.full_name, p.position, g.season_year, g.season_type,
         CASE WHEN rushing_att > 0 THEN 'carry' ELSE 'target' END AS kind,
         CASE WHEN yardline = 'MIDFIELD' THEN 50
              WHEN yardline LIKE 'OPP %' THEN TRY_CAST(substr(yardline, 5) AS INTEGER)
              WHEN yardline LIKE 'OWN %' THEN 100 - TRY_CAST(substr(yardline, 5) AS INTEGER) END AS to_goal,
         (COALESCE(receiving_yds, 0) + COALESCE(rushing_yds, 0)) / 10.0
         + 6 * (COALESCE(receiving_tds, 0) + COALESCE(rushing_tds, 0))
         + 2 * (COALESCE(receiving_twoptm, 0) + COALESCE(rushing_twoptm, 0)) AS points
  FROM play_player pp
  JOIN (SELECT gsis_id, play_id, pos_team, yardline
        FROM play JOIN agg_play USING (gsis_id, drive_id, play_id)) x USING (gsis_id, play_id)
  JOIN game g USING (gsis_id)
  JOIN player p USING (player_id)
  WHERE pp.team = x.pos_team AND (rushing_att > 0 OR receiving_tar > 0)
),
compared AS (SELECT *, AVG(points) OVER (PARTITION BY kind, to_goal) AS usual FROM credits)
SELECT player_id, full_name, position, season_year, season_type,
       COUNT(*) FILTER (kind = 'carry') AS carries, COUNT(*) FILTER (kind = 'target') AS targets,
       CAST(SUM(points) AS DOUBLE) AS points, SUM(usual) AS expected_points
FROM compared GROUP BY ALL
