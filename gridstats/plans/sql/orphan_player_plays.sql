-- Player-play rows without a play, game or player, naming the first missing partner.
SELECT pp.gsis_id, pp.drive_id, pp.play_id, pp.player_id, pp.team,
       CASE
         WHEN NOT EXISTS (SELECT 1 FROM play p WHERE p.gsis_id = pp.gsis_id AND p.play_id = pp.play_id) THEN 'play'
         WHEN NOT EXISTS (SELECT 1 FROM game g WHERE g.gsis_id = pp.gsis_id) THEN 'game'
         ELSE 'player'
       END AS missing
FROM play_player pp
WHERE NOT EXISTS (SELECT 1 FROM play p WHERE p.gsis_id = pp.gsis_id AND p.play_id = pp.play_id)
   OR NOT EXISTS (SELECT 1 FROM game g WHERE g.gsis_id = pp.gsis_id)
   OR NOT EXISTS (SELECT 1 FROM player r WHERE r.player_id = pp.player_id)
