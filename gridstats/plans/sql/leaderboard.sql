-- Top 30 player-weeks of one position by one stat, with the board's companion stats.
WITH pw AS ({player_week_totals})
SELECT full_name, team, year, week, rank, {stat}{companion_list}
FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (
           ORDER BY {stat} DESC NULLS LAST, full_name, team, year, week) AS INTEGER) AS rank
  FROM pw
) ranked
WHERE rank <= 30
