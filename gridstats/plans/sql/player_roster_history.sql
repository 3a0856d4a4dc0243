-- Validity intervals of each known player's roster state, one per distinct change.
WITH changes AS (
  SELECT DISTINCT * FROM roster_change WHERE player_id IN (SELECT player_id FROM player)
)
SELECT change_id, player_id, team, position, status, CAST(changed_at AS TIMESTAMP) AS valid_from,
       CAST(LEAD(changed_at) OVER (PARTITION BY player_id ORDER BY changed_at, change_id) AS TIMESTAMP) AS valid_to
FROM changes
