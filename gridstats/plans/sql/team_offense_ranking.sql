-- Top 32 team-weeks by total offensive yards.
WITH tw AS ({team_week_totals})
SELECT pos_team, year, week, rank, total_offense_yds, total_offense_tds, play_count, first_down,
       rush_pct, rushing_yds, rushing_tds, pass_pct, passing_yds, passing_tds
FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (
           ORDER BY total_offense_yds DESC NULLS LAST, pos_team, year, week) AS INTEGER) AS rank
  FROM tw
) ranked
WHERE rank <= 32
