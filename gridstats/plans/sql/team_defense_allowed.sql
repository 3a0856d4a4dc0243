-- Yards, touchdowns and plays allowed per defense (the offense's opponent) and week.
WITH rows AS ({team_plays}),
sums AS (
  SELECT opp_team AS defense, year, week,
         CAST(COALESCE(SUM(total_offense_yds), 0) AS BIGINT) AS yds_allowed,
         CAST(COALESCE(SUM(total_offense_tds), 0) AS BIGINT) AS tds_allowed,
         CAST(COALESCE(SUM(play_count), 0) AS BIGINT) AS plays_faced,
         CAST(COALESCE(SUM(rushing_yds), 0) AS BIGINT) AS rush_yds_allowed,
         CAST(COALESCE(SUM(passing_yds), 0) AS BIGINT) AS pass_yds_allowed
  FROM rows
  GROUP BY opp_team, year, week
)
SELECT *, CAST(yds_allowed AS DOUBLE) / NULLIF(plays_faced, 0) AS yds_per_play FROM sums
