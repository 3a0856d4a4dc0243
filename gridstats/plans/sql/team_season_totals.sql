-- Season offense totals and run/pass mix per (pos_team, year).
WITH rows AS ({team_plays}),
sums AS (
  SELECT pos_team, year,
         CAST(COUNT(DISTINCT gsis_id) AS BIGINT) AS games,
         CAST(COALESCE(SUM(total_offense_yds), 0) AS BIGINT) AS total_offense_yds,
         CAST(COALESCE(SUM(total_offense_tds), 0) AS BIGINT) AS total_offense_tds,
         CAST(COALESCE(SUM(play_count), 0) AS BIGINT) AS play_count,
         CAST(COALESCE(SUM(first_down), 0) AS BIGINT) AS first_down,
         CAST(COALESCE(SUM(rushing_att), 0) AS BIGINT) AS rushing_att,
         CAST(COALESCE(SUM(rushing_yds), 0) AS BIGINT) AS rushing_yds,
         CAST(COALESCE(SUM(rushing_tds), 0) AS BIGINT) AS rushing_tds,
         CAST(COALESCE(SUM(passing_att), 0) AS BIGINT) AS passing_att,
         CAST(COALESCE(SUM(passing_yds), 0) AS BIGINT) AS passing_yds,
         CAST(COALESCE(SUM(passing_tds), 0) AS BIGINT) AS passing_tds
  FROM rows
  GROUP BY pos_team, year
)
SELECT pos_team, year, games, total_offense_yds, total_offense_tds, play_count, first_down,
       CAST(rushing_att AS DOUBLE) / NULLIF(play_count, 0) AS rush_pct,
       rushing_att, rushing_yds, rushing_tds,
       CAST(passing_att AS DOUBLE) / NULLIF(play_count, 0) AS pass_pct,
       passing_att, passing_yds, passing_tds
FROM sums
