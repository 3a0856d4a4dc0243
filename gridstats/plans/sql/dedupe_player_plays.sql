-- One row per distinct play_player row.
SELECT DISTINCT * FROM play_player
