-- Weekly passing totals of quarterbacks with the league's passer rating.
WITH sums AS (
  SELECT n.full_name, c.team, s.year, s.week,
         CAST(COALESCE(SUM(c.passing_att), 0) AS BIGINT) AS passing_att,
         CAST(COALESCE(SUM(c.passing_cmp), 0) AS BIGINT) AS passing_cmp,
         CAST(COALESCE(SUM(c.passing_yds), 0) AS BIGINT) AS passing_yds,
         CAST(COALESCE(SUM(c.passing_tds), 0) AS BIGINT) AS passing_tds,
         CAST(COALESCE(SUM(c.passing_int), 0) AS BIGINT) AS passing_int,
         CAST(COALESCE(SUM(c.passing_sk), 0) AS BIGINT) AS passing_sk
  FROM ({season_plays}) s JOIN play_player c ON c.gsis_id = s.gsis_id AND c.play_id = s.play_id AND c.team = s.pos_team
  JOIN player n ON n.player_id = c.player_id
  WHERE n.position = 'QB' AND n.full_name IS NOT NULL
  GROUP BY ALL
)
SELECT *, CASE WHEN passing_att > 0 THEN 100 / 6.0 * (
    greatest(0, least(2.375, 5 * (passing_cmp / passing_att - 0.3)))
  + greatest(0, least(2.375, (passing_yds / passing_att - 3) / 4))
  + greatest(0, least(2.375, 20 * passing_tds / passing_att))
  + greatest(0, least(2.375, 2.375 - 25 * passing_int / passing_att))) END AS passer_rating
FROM sums
