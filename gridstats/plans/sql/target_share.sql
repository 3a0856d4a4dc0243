-- Each player's share of the team's targets and carries per week.
WITH rows AS ({player_usage_rows}),
weekly AS (
  SELECT full_name, team, year, week,
         CAST(COALESCE(SUM(receiving_tar), 0) AS BIGINT) AS targets,
         CAST(COALESCE(SUM(rushing_att), 0) AS BIGINT) AS carries
  FROM rows GROUP BY full_name, team, year, week
),
shared AS (
  SELECT *, CAST(SUM(targets) OVER (PARTITION BY team, year, week) AS BIGINT) AS team_targets,
         CAST(SUM(carries) OVER (PARTITION BY team, year, week) AS BIGINT) AS team_carries
  FROM weekly
)
SELECT full_name, team, year, week, targets, team_targets,
       CAST(targets AS DOUBLE) / NULLIF(team_targets, 0) AS target_share,
       carries, team_carries, CAST(carries AS DOUBLE) / NULLIF(team_carries, 0) AS carry_share
FROM shared
