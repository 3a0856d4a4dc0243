-- Weekly fantasy points per player with the default weights, ranked within position and week.
WITH rows AS ({player_usage_rows}),
sums AS (
  SELECT full_name, team, position, year, week,
         COALESCE(SUM(receiving_yds), 0) AS receiving_yds, COALESCE(SUM(rushing_yds), 0) AS rushing_yds,
         COALESCE(SUM(receiving_tds), 0) AS receiving_tds, COALESCE(SUM(rushing_tds), 0) AS rushing_tds,
         COALESCE(SUM(receiving_rec), 0) AS receiving_rec,
         COALESCE(SUM(receiving_twoptm), 0) AS receiving_twoptm,
         COALESCE(SUM(rushing_twoptm), 0) AS rushing_twoptm
  FROM rows GROUP BY full_name, team, position, year, week
),
scored AS (
  SELECT full_name, team, position, year, week,
         CAST(0.1 AS DOUBLE) * CAST(receiving_yds AS DOUBLE) + CAST(0.1 AS DOUBLE) * CAST(rushing_yds AS DOUBLE)
         + CAST(6.0 AS DOUBLE) * CAST(receiving_tds AS DOUBLE) + CAST(6.0 AS DOUBLE) * CAST(rushing_tds AS DOUBLE)
         + CAST(0.0 AS DOUBLE) * CAST(receiving_rec AS DOUBLE)
         + CAST(2.0 AS DOUBLE) * CAST(receiving_twoptm AS DOUBLE)
         + CAST(2.0 AS DOUBLE) * CAST(rushing_twoptm AS DOUBLE) AS points
  FROM sums
)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY position, year, week
                                  ORDER BY points DESC, full_name, team) AS INTEGER) AS rank
FROM scored
