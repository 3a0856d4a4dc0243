-- One player's weeks plus a season total row (week NULL); the player is the season's
-- total-yards leader over all positions, matched by normalized name.
WITH rows AS (
  SELECT pr.full_name, pp.team, g.season_year AS year, g.week,
         pp.receiving_tar, pp.receiving_rec, pp.receiving_yds, pp.rushing_att, pp.rushing_yds,
         pp.receiving_yds + pp.rushing_yds AS total_yds,
         pp.rushing_tds + pp.receiving_tds AS total_tds,
         lower(regexp_replace(trim(pr.full_name), '\s+', ' ', 'g')) AS norm_name
  FROM play_player pp
  JOIN play p ON pp.gsis_id = p.gsis_id AND pp.play_id = p.play_id
  JOIN game g ON g.gsis_id = pp.gsis_id
  JOIN player pr ON pr.player_id = pp.player_id
  JOIN agg_play ag ON ag.gsis_id = p.gsis_id AND ag.drive_id = p.drive_id AND ag.play_id = p.play_id
  WHERE pp.team = p.pos_team
    AND pr.full_name IS NOT NULL
    AND g.season_year = {year}
    AND g.season_type = '{season_type}'
),
leader AS (
  SELECT norm_name FROM (
    SELECT full_name, team, norm_name, COALESCE(SUM(total_yds), 0) AS total_yds
    FROM rows GROUP BY full_name, team, norm_name
  ) ORDER BY total_yds DESC, full_name, team LIMIT 1
),
picked AS (SELECT * FROM rows WHERE norm_name IN (SELECT norm_name FROM leader))
SELECT full_name, team, year, week,
       CAST(COALESCE(SUM(receiving_tar), 0) AS BIGINT) AS receiving_tar,
       CAST(COALESCE(SUM(receiving_rec), 0) AS BIGINT) AS receiving_rec,
       CAST(COALESCE(SUM(receiving_yds), 0) AS BIGINT) AS receiving_yds,
       CAST(COALESCE(SUM(rushing_att), 0) AS BIGINT) AS rushing_att,
       CAST(COALESCE(SUM(rushing_yds), 0) AS BIGINT) AS rushing_yds,
       CAST(COALESCE(SUM(total_yds), 0) AS BIGINT) AS total_yds,
       CAST(COALESCE(SUM(total_tds), 0) AS BIGINT) AS total_tds
FROM picked GROUP BY full_name, team, year, week
UNION ALL
SELECT full_name, team, year, CAST(NULL AS INTEGER) AS week,
       CAST(COALESCE(SUM(receiving_tar), 0) AS BIGINT),
       CAST(COALESCE(SUM(receiving_rec), 0) AS BIGINT),
       CAST(COALESCE(SUM(receiving_yds), 0) AS BIGINT),
       CAST(COALESCE(SUM(rushing_att), 0) AS BIGINT),
       CAST(COALESCE(SUM(rushing_yds), 0) AS BIGINT),
       CAST(COALESCE(SUM(total_yds), 0) AS BIGINT),
       CAST(COALESCE(SUM(total_tds), 0) AS BIGINT)
FROM picked GROUP BY full_name, team, year
