-- Player-week rushing and receiving totals over distinct player-play rows of every season.
WITH pp AS (SELECT DISTINCT * FROM play_player)
SELECT pp.player_id, g.season_year AS year, g.season_type, g.week,
       CAST(COALESCE(SUM(pp.rushing_att), 0) AS BIGINT) AS rushing_att,
       CAST(COALESCE(SUM(pp.rushing_yds), 0) AS BIGINT) AS rushing_yds,
       CAST(COALESCE(SUM(pp.receiving_tar), 0) AS BIGINT) AS receiving_tar,
       CAST(COALESCE(SUM(pp.receiving_rec), 0) AS BIGINT) AS receiving_rec,
       CAST(COALESCE(SUM(pp.receiving_yds), 0) AS BIGINT) AS receiving_yds
FROM pp
JOIN play p ON pp.gsis_id = p.gsis_id AND pp.play_id = p.play_id
JOIN game g ON g.gsis_id = pp.gsis_id
WHERE pp.team = p.pos_team AND pp.player_id IN (SELECT player_id FROM player)
GROUP BY pp.player_id, g.season_year, g.season_type, g.week
