-- Form of each back and receiver before a game, beside what the opponent has allowed to that position.
WITH points AS (
  SELECT c.player_id, n.position, c.team, g.gsis_id, g.season_year AS year, g.season_type, g.week,
         0.1 * COALESCE(c.receiving_yds, 0) + 0.1 * COALESCE(c.rushing_yds, 0) + 6 * COALESCE(c.receiving_tds, 0)
         + 6 * COALESCE(c.rushing_tds, 0) + 2 * COALESCE(c.receiving_twoptm, 0) + 2 * COALESCE(c.rushing_twoptm, 0) AS points
  FROM play_player c JOIN play p ON p.gsis_id = c.gsis_id AND p.play_id = c.play_id AND p.pos_team = c.team
  JOIN agg_play a ON a.gsis_id = p.gsis_id AND a.drive_id = p.drive_id AND a.play_id = p.play_id
  JOIN game g ON g.gsis_id = c.gsis_id JOIN player n ON n.player_id = c.player_id
  WHERE n.position IN ('RB', 'WR')
),
sides AS (
  SELECT gsis_id, season_year AS year, season_type, week, home_team AS team, away_team AS opponent FROM game
  UNION ALL SELECT gsis_id, season_year, season_type, week, away_team, home_team FROM game
),
sheet AS (
  SELECT s.*, n.player_id, n.full_name, n.position, n.status
  FROM sides s JOIN player n ON n.team = s.team WHERE n.position IN ('RB', 'WR')
),
form AS (
  SELECT s.gsis_id, s.player_id, COUNT(DISTINCT p.gsis_id) AS games, SUM(p.points) AS points
  FROM sheet s JOIN points p ON p.player_id = s.player_id AND (p.year, p.season_type) = (s.year, s.season_type) AND p.week < s.week
  GROUP BY ALL
),
faced AS (
  SELECT s.gsis_id, s.player_id, s.position, s.opponent, o.gsis_id AS past
  FROM sheet s JOIN sides o ON o.team = s.opponent AND (o.year, o.season_type) = (s.year, s.season_type) AND o.week < s.week
  SEMI JOIN play ON play.gsis_id = o.gsis_id
),
allowed AS (
  SELECT f.gsis_id, f.player_id, COUNT(DISTINCT f.past) AS opp_games, COALESCE(SUM(p.points), 0) AS points
  FROM faced f LEFT JOIN points p ON p.gsis_id = f.past AND p.position = f.position AND p.team <> f.opponent
  GROUP BY ALL
)
SELECT s.gsis_id, s.year, s.season_type, s.week, s.player_id, s.full_name, s.position, s.team, s.opponent, s.status,
       COALESCE(f.games, 0) AS games, CAST(f.points / f.games AS DOUBLE) AS points_per_game,
       COALESCE(a.opp_games, 0) AS opp_games, CAST(a.points / a.opp_games AS DOUBLE) AS opp_allowed_per_game
FROM sheet s LEFT JOIN form f USING (gsis_id, player_id) LEFT JOIN allowed a USING (gsis_id, player_id)
