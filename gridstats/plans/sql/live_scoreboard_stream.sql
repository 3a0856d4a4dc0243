-- Current state per scheduled game after the whole feed: newest event by (updated_at, event_id).
WITH events AS (SELECT DISTINCT * FROM game_feed),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY gsis_id ORDER BY updated_at DESC, event_id DESC) AS n,
         COUNT(DISTINCT event_id) OVER (PARTITION BY gsis_id) AS events
  FROM events
)
SELECT r.gsis_id, g.home_team, g.away_team, r.home_score, r.away_score, r.quarter, r.finished, CAST(r.updated_at AS TIMESTAMP) AS updated_at,
       CAST(r.events AS BIGINT) AS events
FROM ranked r JOIN game g ON g.gsis_id = r.gsis_id
WHERE r.n = 1
