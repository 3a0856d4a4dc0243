-- Team-week offense totals of every season and type, keyed also by season type.
WITH rows AS (
  SELECT p.pos_team, g.season_year AS year, g.season_type, g.week, p.first_down,
         ap.rushing_att, ap.rushing_yds, ap.rushing_tds, ap.passing_att, ap.passing_yds, ap.passing_tds,
         ap.receiving_yds + ap.rushing_yds AS total_offense_yds,
         ap.receiving_tds + ap.rushing_tds AS total_offense_tds
  FROM play p
  JOIN agg_play ap ON p.gsis_id = ap.gsis_id AND p.drive_id = ap.drive_id AND p.play_id = ap.play_id
  JOIN game g ON g.gsis_id = p.gsis_id
  WHERE p.pos_team <> 'UNK'
),
sums AS (
  SELECT pos_team, year, season_type, week, COUNT(*) AS play_count,
         COALESCE(SUM(total_offense_yds), 0) AS total_offense_yds,
         COALESCE(SUM(total_offense_tds), 0) AS total_offense_tds,
         COALESCE(SUM(first_down), 0) AS first_down, COALESCE(SUM(rushing_att), 0) AS rushing_att,
         COALESCE(SUM(rushing_yds), 0) AS rushing_yds, COALESCE(SUM(rushing_tds), 0) AS rushing_tds,
         COALESCE(SUM(passing_att), 0) AS passing_att, COALESCE(SUM(passing_yds), 0) AS passing_yds,
         COALESCE(SUM(passing_tds), 0) AS passing_tds
  FROM rows GROUP BY pos_team, year, season_type, week
)
SELECT pos_team, year, season_type, week, CAST(total_offense_yds AS BIGINT) AS total_offense_yds,
       CAST(total_offense_tds AS BIGINT) AS total_offense_tds, CAST(play_count AS BIGINT) AS play_count,
       CAST(first_down AS BIGINT) AS first_down, CAST(rushing_att AS DOUBLE) / NULLIF(play_count, 0) AS rush_pct,
       CAST(rushing_yds AS BIGINT) AS rushing_yds, CAST(rushing_tds AS BIGINT) AS rushing_tds,
       CAST(passing_att AS DOUBLE) / NULLIF(play_count, 0) AS pass_pct,
       CAST(passing_yds AS BIGINT) AS passing_yds, CAST(passing_tds AS BIGINT) AS passing_tds
FROM sums
