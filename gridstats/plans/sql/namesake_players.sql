-- Names held by two or more player ids.
WITH named AS (SELECT * FROM player WHERE full_name IS NOT NULL),
pairs AS (
  SELECT full_name, COUNT(*) FILTER (WHERE ids >= 2) AS same_team_position
  FROM (SELECT full_name, team, position, COUNT(DISTINCT player_id) AS ids
        FROM named GROUP BY full_name, team, position) t
  GROUP BY full_name
)
SELECT n.full_name, CAST(COUNT(DISTINCT n.player_id) AS BIGINT) AS ids,
       CAST(MAX(p.same_team_position) AS BIGINT) AS same_team_position,
       list_sort(list_distinct(list(n.player_id))) AS player_ids
FROM named n JOIN pairs p ON p.full_name = n.full_name
GROUP BY n.full_name
HAVING COUNT(DISTINCT n.player_id) >= 2
