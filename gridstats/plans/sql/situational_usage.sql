-- Third-down, red-zone (to goal <= 20) and goal-line (to goal <= 5) usage per player-week.
WITH rows AS ({player_usage_rows})
SELECT full_name, team, year, week,
  CAST(COALESCE(SUM(rushing_att) FILTER (WHERE down = 3), 0) AS BIGINT) AS third_down_carries,
  CAST(COALESCE(SUM(receiving_tar) FILTER (WHERE down = 3), 0) AS BIGINT) AS third_down_targets,
  CAST(COALESCE(SUM(rushing_att) FILTER (WHERE down = 3), 0)
       + COALESCE(SUM(receiving_rec) FILTER (WHERE down = 3), 0) AS BIGINT) AS third_down_touches,
  CAST(COALESCE(SUM(rushing_att) FILTER (WHERE to_goal <= 20), 0) AS BIGINT) AS red_zone_carries,
  CAST(COALESCE(SUM(receiving_tar) FILTER (WHERE to_goal <= 20), 0) AS BIGINT) AS red_zone_targets,
  CAST(COALESCE(SUM(rushing_att) FILTER (WHERE to_goal <= 20), 0)
       + COALESCE(SUM(receiving_rec) FILTER (WHERE to_goal <= 20), 0) AS BIGINT) AS red_zone_touches,
  CAST(COALESCE(SUM(rushing_att) FILTER (WHERE to_goal <= 5), 0) AS BIGINT) AS goal_line_carries,
  CAST(COALESCE(SUM(receiving_tar) FILTER (WHERE to_goal <= 5), 0) AS BIGINT) AS goal_line_targets,
  CAST(COALESCE(SUM(rushing_att) FILTER (WHERE to_goal <= 5), 0)
       + COALESCE(SUM(receiving_rec) FILTER (WHERE to_goal <= 5), 0) AS BIGINT) AS goal_line_touches
FROM rows
GROUP BY full_name, team, year, week
