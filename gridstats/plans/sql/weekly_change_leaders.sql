-- Changes of one week over each player's latest earlier week of the season, 30 per stat.
WITH pw AS ({player_week_totals}),
cur AS (SELECT * FROM pw WHERE week = {change_week}),
prev AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY full_name, team ORDER BY week DESC) AS rn
  FROM pw WHERE week < {change_week}
),
paired AS (
  SELECT c.full_name, c.team, p.week AS prev_week,
         c.rushing_att AS c_att, p.rushing_att AS p_att, c.receiving_tar AS c_tar, p.receiving_tar AS p_tar,
         c.receiving_rec AS c_rec, p.receiving_rec AS p_rec, c.total_yds AS c_yds, p.total_yds AS p_yds
  FROM cur c JOIN prev p ON p.full_name = c.full_name AND p.team = c.team AND p.rn = 1
),
long AS (
  SELECT 'rushing_att' AS stat, full_name, team, prev_week, c_att AS current, p_att AS previous FROM paired
  UNION ALL SELECT 'receiving_tar', full_name, team, prev_week, c_tar, p_tar FROM paired
  UNION ALL SELECT 'receiving_rec', full_name, team, prev_week, c_rec, p_rec FROM paired
  UNION ALL SELECT 'total_yds', full_name, team, prev_week, c_yds, p_yds FROM paired
),
ranked AS (
  SELECT *, current - previous AS change,
         CAST(ROW_NUMBER() OVER (PARTITION BY stat ORDER BY current - previous DESC NULLS LAST, full_name, team)
              AS INTEGER) AS rank
  FROM long
)
SELECT stat, rank, full_name, team, prev_week,
       CAST(current AS BIGINT) AS current, CAST(previous AS BIGINT) AS previous, CAST(change AS BIGINT) AS change
FROM ranked WHERE rank <= 30
