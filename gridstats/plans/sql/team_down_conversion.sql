-- Third- and fourth-down conversion rates per offense and week.
WITH rows AS ({team_plays}),
sums AS (
  SELECT pos_team, year, week,
         CAST(COALESCE(SUM(third_down_att), 0) AS BIGINT) AS third_down_att,
         CAST(COALESCE(SUM(third_down_conv), 0) AS BIGINT) AS third_down_conv,
         CAST(COALESCE(SUM(fourth_down_att), 0) AS BIGINT) AS fourth_down_att,
         CAST(COALESCE(SUM(fourth_down_conv), 0) AS BIGINT) AS fourth_down_conv
  FROM rows
  GROUP BY pos_team, year, week
)
SELECT pos_team, year, week, third_down_att, third_down_conv,
       CAST(third_down_conv AS DOUBLE) / NULLIF(third_down_att, 0) AS third_down_rate,
       fourth_down_att, fourth_down_conv,
       CAST(fourth_down_conv AS DOUBLE) / NULLIF(fourth_down_att, 0) AS fourth_down_rate
FROM sums
