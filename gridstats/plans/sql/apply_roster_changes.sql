-- Players after their latest roster change (latest changed_at, ties by larger change_id).
WITH changes AS (SELECT DISTINCT * FROM roster_change),
latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY player_id ORDER BY changed_at DESC, change_id DESC) AS n
    FROM changes
  ) c WHERE n = 1
)
SELECT p.player_id, p.full_name,
       CASE WHEN l.player_id IS NULL THEN p.team ELSE COALESCE(l.team, p.team) END AS team,
       CASE WHEN l.player_id IS NULL THEN p.position ELSE l.position END AS position,
       CASE WHEN l.player_id IS NULL THEN p.status ELSE l.status END AS status,
       CAST(l.changed_at AS TIMESTAMP) AS changed_at
FROM player p LEFT JOIN latest l ON l.player_id = p.player_id
