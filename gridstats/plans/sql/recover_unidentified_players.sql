-- Who ran or threw where the play-by-play names nobody, one row per play and role.
WITH credits AS (
  SELECT DISTINCT *, unnest(list_filter(['runner', 'passer'], lambda r:
    CASE r WHEN 'runner' THEN rushing_att > 0 ELSE passing_att > 0 OR passing_sk > 0 END)) AS role
  FROM play_player
),
unnamed AS (
  SELECT gsis_id, play_id, role, COUNT(*) AS credits_without_name
  FROM credits WHERE player_id = '00-0000000' GROUP BY ALL
),
quarterbacks AS (
  SELECT DISTINCT gsis_id, play_id, player_id
  FROM (SELECT gsis_id, play_id, unnest(players) AS player_id FROM participation)
  WHERE player_id IN (SELECT player_id FROM player WHERE position = 'QB')
),
candidates AS (
  SELECT DISTINCT gsis_id, play_id, 'runner' AS role, player_id FROM carry_contact
  UNION ALL
  SELECT gsis_id, play_id, 'passer', MIN(player_id) FROM quarterbacks GROUP BY gsis_id, play_id HAVING COUNT(*) = 1
),
accepted AS (
  SELECT c.*, full_name FROM candidates c JOIN unnamed USING (gsis_id, play_id, role) JOIN player USING (player_id)
  WHERE credits_without_name = 1 AND player_id <> '00-0000000'
    AND NOT EXISTS (SELECT 1 FROM credits k WHERE (k.gsis_id, k.play_id, k.role, k.player_id)
                                                 = (c.gsis_id, c.play_id, c.role, c.player_id))
)
SELECT gsis_id, play_id, role, player_id AS found_id, full_name
FROM unnamed LEFT JOIN accepted USING (gsis_id, play_id, role)
