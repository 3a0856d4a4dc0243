-- Default candidate teams whose code is absent from the team table.
WITH candidates(ordinal, team_id, city, name) AS (
  VALUES (0, 'GLR', 'Glenrow', 'Sentinels'), (1, 'ORC', 'Orchard City', 'Monarchs'),
         (2, 'SLT', 'Saltmere', 'Tides')
),
first_listing AS (
  SELECT team_id, city, name FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY team_id ORDER BY ordinal) AS n FROM candidates
  ) c WHERE n = 1
)
SELECT team_id, city, name FROM first_listing
WHERE team_id NOT IN (SELECT team_id FROM team WHERE team_id IS NOT NULL)
