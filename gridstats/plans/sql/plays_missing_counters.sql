-- Plays without an agg_play row, with the week of their game.
SELECT p.gsis_id, p.drive_id, p.play_id, p.pos_team, p.first_down, g.season_year, g.season_type, g.week
FROM play p
LEFT JOIN game g ON g.gsis_id = p.gsis_id
WHERE NOT EXISTS (SELECT 1 FROM agg_play a WHERE a.gsis_id = p.gsis_id AND a.drive_id = p.drive_id
                  AND a.play_id = p.play_id)
