-- Every drive on one line.
WITH plays AS (
  SELECT p.*, g.season_year, g.season_type, g.week,
         COALESCE(c.rushing_yds, 0) + COALESCE(c.receiving_yds, 0) AS gained,
         COALESCE(c.rushing_tds, 0) + COALESCE(c.receiving_tds, 0) AS scored,
         regexp_extract(p.time, '^\(Q([0-9]+),([0-9]+)\)$', ['quarter', 'rest']) AS clock
  FROM play p JOIN game g USING (gsis_id) LEFT JOIN agg_play c USING (gsis_id, drive_id, play_id)
),
drives AS (
  SELECT gsis_id, drive_id, season_year, season_type, week,
         first(pos_team ORDER BY play_id) FILTER (WHERE pos_team <> 'UNK') AS team,
         COUNT(*) AS plays, CAST(SUM(gained) AS BIGINT) AS yards, CAST(SUM(first_down) AS BIGINT) AS first_downs,
         CAST(SUM(scored) AS BIGINT) AS touchdowns,
         first(yardline ORDER BY play_id) FILTER (WHERE down IS NOT NULL) AS start,
         first(clock ORDER BY play_id) AS begins, last(clock ORDER BY play_id) AS ends,
         last(note ORDER BY play_id) AS last_note
  FROM plays GROUP BY ALL
)
SELECT gsis_id, drive_id, season_year, season_type, week, team, plays, yards, first_downs, touchdowns,
       CASE WHEN start = 'MIDFIELD' THEN 50 WHEN start LIKE 'OPP %' THEN CAST(start[5:] AS INTEGER)
            WHEN start LIKE 'OWN %' THEN 100 - CAST(start[5:] AS INTEGER) END AS start_to_goal,
       900 * (TRY_CAST(ends.quarter AS INTEGER) - TRY_CAST(begins.quarter AS INTEGER))
         - TRY_CAST(ends.rest AS INTEGER) + TRY_CAST(begins.rest AS INTEGER) AS seconds,
       last_note
FROM drives
