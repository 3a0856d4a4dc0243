-- Stored player-week and team-week rows per week of every season and type.
WITH player_rows AS (
  SELECT g.season_year, g.season_type, g.week,
         COUNT(DISTINCT (pr.full_name, pp.team, COALESCE(pr.position, chr(0)))) AS player_rows
  FROM play_player pp
  JOIN play p ON pp.gsis_id = p.gsis_id AND pp.play_id = p.play_id
  JOIN game g ON g.gsis_id = pp.gsis_id
  JOIN player pr ON pr.player_id = pp.player_id
  JOIN agg_play ag ON ag.gsis_id = p.gsis_id AND ag.drive_id = p.drive_id AND ag.play_id = p.play_id
  WHERE pp.team = p.pos_team AND pr.full_name IS NOT NULL
  GROUP BY ALL
),
team_rows AS (
  SELECT g.season_year, g.season_type, g.week, COUNT(DISTINCT p.pos_team) AS team_rows
  FROM play p
  JOIN agg_play ap ON p.gsis_id = ap.gsis_id AND p.drive_id = ap.drive_id AND p.play_id = ap.play_id
  JOIN game g ON g.gsis_id = p.gsis_id
  WHERE p.pos_team <> 'UNK'
  GROUP BY ALL
)
SELECT CAST(COALESCE(a.season_year, b.season_year) AS INTEGER) AS season_year,
       COALESCE(a.season_type, b.season_type) AS season_type,
       CAST(COALESCE(a.week, b.week) AS INTEGER) AS week,
       CAST(COALESCE(a.player_rows, 0) AS BIGINT) AS player_rows,
       CAST(COALESCE(b.team_rows, 0) AS BIGINT) AS team_rows
FROM player_rows a
FULL JOIN team_rows b
  ON a.season_year = b.season_year AND a.season_type = b.season_type AND a.week = b.week
