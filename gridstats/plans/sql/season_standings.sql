-- Win-loss-tie standings of one season and type from finished games with both scores.
WITH games AS (
  SELECT * FROM game
  WHERE season_year = {year} AND season_type = '{season_type}' AND finished
    AND home_score IS NOT NULL AND away_score IS NOT NULL
),
results AS (
  SELECT home_team AS team, home_score AS pf, away_score AS pa FROM games
  UNION ALL SELECT away_team, away_score, home_score FROM games
),
tbl AS (
  SELECT team, COUNT(*) AS games, COUNT(*) FILTER (WHERE pf > pa) AS wins,
         COUNT(*) FILTER (WHERE pf < pa) AS losses, COUNT(*) FILTER (WHERE pf = pa) AS ties,
         SUM(pf) AS points_for, SUM(pa) AS points_against
  FROM results GROUP BY team
)
SELECT team, CAST(games AS BIGINT) AS games, CAST(wins AS BIGINT) AS wins, CAST(losses AS BIGINT) AS losses,
       CAST(ties AS BIGINT) AS ties, CAST(points_for AS BIGINT) AS points_for,
       CAST(points_against AS BIGINT) AS points_against,
       (CAST(wins AS DOUBLE) + CAST(ties AS DOUBLE) / 2) / games AS win_pct,
       CAST(ROW_NUMBER() OVER (ORDER BY (CAST(wins AS DOUBLE) + CAST(ties AS DOUBLE) / 2) / games DESC,
                               points_for - points_against DESC, team) AS INTEGER) AS rank
FROM tbl
