-- The team table after seeding: existing rows unchanged plus the missing candidates.
SELECT team_id, city, name FROM team
UNION ALL
SELECT team_id, city, name FROM ({missing_teams}) added
