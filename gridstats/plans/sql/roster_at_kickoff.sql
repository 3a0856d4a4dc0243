-- The roster entry in force when each player's game began.
WITH played AS (
  SELECT DISTINCT player_id, gsis_id, p.team, season_year, season_type, week, start_time
  FROM play_player p JOIN game USING (gsis_id) SEMI JOIN player USING (player_id)
)
SELECT p.player_id, p.gsis_id, p.team, p.season_year, p.season_type, p.week, r.team AS roster_team,
       r.position AS roster_position, r.status AS roster_status, r.changed_at AS roster_since
FROM played p LEFT JOIN roster_change r ON r.player_id = p.player_id AND r.changed_at <= p.start_time
QUALIFY row_number() OVER (PARTITION BY p.player_id, p.gsis_id, p.team ORDER BY r.changed_at DESC NULLS LAST, r.change_id DESC) = 1
