-- Per week: plays, plays inserted more than {lag_hours} hours after kickoff, and the largest lag.
WITH rows AS (
  SELECT g.season_year, g.season_type, g.week,
         epoch_us(p.time_inserted) - epoch_us(g.start_time) AS lag_us
  FROM play p JOIN game g ON g.gsis_id = p.gsis_id
)
SELECT season_year, season_type, week, CAST(COUNT(*) AS BIGINT) AS plays,
       CAST(COUNT(*) FILTER (WHERE lag_us > {lag_hours} * 3600000000.0) AS BIGINT) AS late_plays,
       MAX(lag_us) / 3600000000.0 AS max_lag_hours
FROM rows
GROUP BY season_year, season_type, week
