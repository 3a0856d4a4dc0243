-- All thirteen boards of one position in one long table keyed by (stat, rank).
-- Receiving-first boards show the rushing companions for running backs only.
WITH pw AS ({player_week_totals}),
shown AS (
  SELECT *, CASE WHEN '{position}' = 'RB' THEN 1 END AS rb FROM pw
),
boards AS (
  SELECT 'total_yds' AS stat, CAST(total_yds AS DOUBLE) AS value, full_name, team, year, week,
         rushing_att AS c_rushing_att, rushing_yds AS c_rushing_yds, rushing_tds AS c_rushing_tds,
         receiving_rec AS c_receiving_rec, receiving_yds AS c_receiving_yds,
         receiving_tds AS c_receiving_tds
  FROM shown
  UNION ALL
  SELECT 'total_tds', CAST(total_tds AS DOUBLE), full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, receiving_rec, receiving_yds, receiving_tds
  FROM shown
  UNION ALL
  SELECT 'first_down', CAST(first_down AS DOUBLE), full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, receiving_rec, receiving_yds, receiving_tds
  FROM shown
  UNION ALL
  SELECT 'rushing_att', CAST(rushing_att AS DOUBLE), full_name, team, year, week,
         NULL, rushing_yds, rushing_tds, NULL, NULL, NULL
  FROM shown
  UNION ALL
  SELECT 'rushing_yds', CAST(rushing_yds AS DOUBLE), full_name, team, year, week,
         rushing_att, NULL, rushing_tds, NULL, NULL, NULL
  FROM shown
  UNION ALL
  SELECT 'yards_per_carry', yards_per_carry, full_name, team, year, week,
         rushing_att, rushing_yds, rushing_tds, NULL, NULL, NULL
  FROM shown
  UNION ALL
  SELECT 'receiving_tar', CAST(receiving_tar AS DOUBLE), full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, receiving_rec, receiving_yds, receiving_tds
  FROM shown
  UNION ALL
  SELECT 'receiving_rec', CAST(receiving_rec AS DOUBLE), full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, NULL, receiving_yds, receiving_tds
  FROM shown
  UNION ALL
  SELECT 'receiving_yds', CAST(receiving_yds AS DOUBLE), full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, receiving_rec, NULL, receiving_tds
  FROM shown
  UNION ALL
  SELECT 'yards_per_tar', yards_per_tar, full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, receiving_rec, receiving_yds, receiving_tds
  FROM shown
  UNION ALL
  SELECT 'yards_per_rec', yards_per_rec, full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, receiving_rec, receiving_yds, receiving_tds
  FROM shown
  UNION ALL
  SELECT 'avg_depth_of_tar', avg_depth_of_tar, full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, receiving_rec, receiving_yds, receiving_tds
  FROM shown
  UNION ALL
  SELECT 'receiving_yac_yds', CAST(receiving_yac_yds AS DOUBLE), full_name, team, year, week,
         rb * rushing_att, rb * rushing_yds, rb * rushing_tds, receiving_rec, receiving_yds, receiving_tds
  FROM shown
)
SELECT stat, rank, full_name, team, year, week, value,
       CAST(c_rushing_att AS BIGINT) AS rushing_att, CAST(c_rushing_yds AS BIGINT) AS rushing_yds,
       CAST(c_rushing_tds AS BIGINT) AS rushing_tds, CAST(c_receiving_rec AS BIGINT) AS receiving_rec,
       CAST(c_receiving_yds AS BIGINT) AS receiving_yds, CAST(c_receiving_tds AS BIGINT) AS receiving_tds
FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY stat
           ORDER BY value DESC NULLS LAST, full_name, team, year, week) AS INTEGER) AS rank
  FROM boards
) ranked
WHERE rank <= 30
