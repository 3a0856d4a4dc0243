-- Games updated from their newest feed event, when that event is newer than the stored state.
WITH newest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY gsis_id ORDER BY updated_at DESC, event_id DESC) AS n
    FROM game_feed
  ) f WHERE n = 1
),
joined AS (
  SELECT g.*, f.updated_at AS f_updated_at, f.home_score AS f_home_score, f.away_score AS f_away_score,
         f.finished AS f_finished, COALESCE(f.updated_at > g.time_updated, FALSE) AS newer
  FROM game g LEFT JOIN newest f ON f.gsis_id = g.gsis_id
)
SELECT gsis_id, CAST(start_time AS TIMESTAMP) AS start_time, week, day_of_week, season_year, season_type,
       CASE WHEN newer THEN f_finished ELSE finished END AS finished,
       home_team,
       CASE WHEN newer THEN COALESCE(f_home_score, home_score) ELSE home_score END AS home_score,
       away_team,
       CASE WHEN newer THEN COALESCE(f_away_score, away_score) ELSE away_score END AS away_score,
       CAST(time_inserted AS TIMESTAMP) AS time_inserted,
       CAST(CASE WHEN newer THEN f_updated_at ELSE time_updated END AS TIMESTAMP) AS time_updated
FROM joined
