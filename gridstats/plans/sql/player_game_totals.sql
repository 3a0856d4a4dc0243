-- Offensive totals per (player_id, gsis_id) over every season, position and week.
SELECT pp.player_id, pp.gsis_id, g.season_year, g.season_type, g.week,
       CAST(COALESCE(SUM(pp.receiving_tar), 0) AS BIGINT) AS receiving_tar,
       CAST(COALESCE(SUM(pp.receiving_rec), 0) AS BIGINT) AS receiving_rec,
       CAST(COALESCE(SUM(pp.receiving_yds), 0) AS BIGINT) AS receiving_yds,
       CAST(COALESCE(SUM(pp.receiving_yac_yds), 0) AS BIGINT) AS receiving_yac_yds,
       CAST(COALESCE(SUM(pp.receiving_tds), 0) AS BIGINT) AS receiving_tds,
       CAST(COALESCE(SUM(pp.rushing_att), 0) AS BIGINT) AS rushing_att,
       CAST(COALESCE(SUM(pp.rushing_yds), 0) AS BIGINT) AS rushing_yds,
       CAST(COALESCE(SUM(pp.rushing_tds), 0) AS BIGINT) AS rushing_tds,
       CAST(COALESCE(SUM(pp.receiving_yds + pp.rushing_yds), 0) AS BIGINT) AS total_yds,
       CAST(COALESCE(SUM(pp.rushing_tds + pp.receiving_tds), 0) AS BIGINT) AS total_tds,
       CAST(COALESCE(SUM(p.first_down), 0) AS BIGINT) AS first_down
FROM play_player pp
JOIN play p ON pp.gsis_id = p.gsis_id AND pp.play_id = p.play_id
JOIN game g ON g.gsis_id = pp.gsis_id
JOIN player pr ON pr.player_id = pp.player_id
JOIN agg_play ag ON ag.gsis_id = p.gsis_id AND ag.drive_id = p.drive_id AND ag.play_id = p.play_id
WHERE pp.team = p.pos_team
GROUP BY pp.player_id, pp.gsis_id, g.season_year, g.season_type, g.week
