-- Delivered weeks loaded into an empty store: every week is replaced.
WITH g AS (SELECT * FROM game WHERE gsis_id IS NOT NULL),
weeks AS (SELECT season_year, season_type, week, COUNT(*) AS games FROM g
          GROUP BY season_year, season_type, week),
plays AS (SELECT g.season_year, g.season_type, g.week, COUNT(*) AS plays
          FROM play p JOIN g ON p.gsis_id = g.gsis_id GROUP BY ALL),
player_plays AS (SELECT g.season_year, g.season_type, g.week, COUNT(*) AS player_plays
                 FROM play_player x JOIN g ON x.gsis_id = g.gsis_id GROUP BY ALL)
SELECT w.season_year, w.season_type, w.week, 'replaced' AS status,
       CAST(w.games AS BIGINT) AS games,
       CAST(COALESCE(p.plays, 0) AS BIGINT) AS plays,
       CAST(COALESCE(x.player_plays, 0) AS BIGINT) AS player_plays
FROM weeks w
LEFT JOIN plays p USING (season_year, season_type, week)
LEFT JOIN player_plays x USING (season_year, season_type, week)
