-- Season sums and ratios per (full_name, team, year) with games played.
WITH rows AS ({player_plays}),
sums AS (
  SELECT full_name, team, year,
         CAST(COUNT(DISTINCT gsis_id) AS BIGINT) AS games_played,
         CAST(COALESCE(SUM(first_down), 0) AS BIGINT) AS first_down,
         CAST(COALESCE(SUM(passing_first_down), 0) AS BIGINT) AS passing_first_down,
         CAST(COALESCE(SUM(penalty), 0) AS BIGINT) AS penalty,
         CAST(COALESCE(SUM(rushing_first_down), 0) AS BIGINT) AS rushing_first_down,
         CAST(COALESCE(SUM(third_down_att), 0) AS BIGINT) AS third_down_att,
         CAST(COALESCE(SUM(third_down_conv), 0) AS BIGINT) AS third_down_conv,
         CAST(COALESCE(SUM(third_down_failed), 0) AS BIGINT) AS third_down_failed,
         CAST(COALESCE(SUM(passing_cmp_air_yds), 0) AS BIGINT) AS passing_cmp_air_yds,
         CAST(COALESCE(SUM(passing_incmp_air_yds), 0) AS BIGINT) AS passing_incmp_air_yds,
         CAST(COALESCE(SUM(receiving_rec), 0) AS BIGINT) AS receiving_rec,
         CAST(COALESCE(SUM(receiving_tar), 0) AS BIGINT) AS receiving_tar,
         CAST(COALESCE(SUM(receiving_tds), 0) AS BIGINT) AS receiving_tds,
         CAST(COALESCE(SUM(receiving_twopta), 0) AS BIGINT) AS receiving_twopta,
         CAST(COALESCE(SUM(receiving_twoptm), 0) AS BIGINT) AS receiving_twoptm,
         CAST(COALESCE(SUM(receiving_twoptmissed), 0) AS BIGINT) AS receiving_twoptmissed,
         CAST(COALESCE(SUM(receiving_yac_yds), 0) AS BIGINT) AS receiving_yac_yds,
         CAST(COALESCE(SUM(receiving_yds), 0) AS BIGINT) AS receiving_yds,
         CAST(COALESCE(SUM(rushing_att), 0) AS BIGINT) AS rushing_att,
         CAST(COALESCE(SUM(rushing_loss), 0) AS BIGINT) AS rushing_loss,
         CAST(COALESCE(SUM(rushing_loss_yds), 0) AS BIGINT) AS rushing_loss_yds,
         CAST(COALESCE(SUM(rushing_tds), 0) AS BIGINT) AS rushing_tds,
         CAST(COALESCE(SUM(rushing_twopta), 0) AS BIGINT) AS rushing_twopta,
         CAST(COALESCE(SUM(rushing_twoptm), 0) AS BIGINT) AS rushing_twoptm,
         CAST(COALESCE(SUM(rushing_twoptmissed), 0) AS BIGINT) AS rushing_twoptmissed,
         CAST(COALESCE(SUM(rushing_yds), 0) AS BIGINT) AS rushing_yds,
         CAST(COALESCE(SUM(total_yds), 0) AS BIGINT) AS total_yds,
         CAST(COALESCE(SUM(depth_of_tar), 0) AS BIGINT) AS depth_of_tar,
         CAST(COALESCE(SUM(total_tds), 0) AS BIGINT) AS total_tds
  FROM rows
  WHERE full_name IS NOT NULL
  GROUP BY full_name, team, year
)
SELECT *,
       CAST(rushing_yds AS DOUBLE) / NULLIF(rushing_att, 0) AS yards_per_carry,
       CAST(receiving_yds AS DOUBLE) / NULLIF(receiving_tar, 0) AS yards_per_tar,
       CAST(depth_of_tar AS DOUBLE) / NULLIF(receiving_tar, 0) AS avg_depth_of_tar,
       CAST(receiving_yds AS DOUBLE) / NULLIF(receiving_rec, 0) AS yards_per_rec,
       CAST(depth_of_tar AS DOUBLE) / NULLIF(receiving_rec, 0) AS avg_depth_of_rec
FROM sums
