-- Per game with plays: all plays, and those with possession 'UNK', missing, or held by neither team.
SELECT p.gsis_id, g.season_year, g.season_type, g.week,
       CAST(COUNT(*) AS BIGINT) AS plays,
       CAST(COUNT(*) FILTER (WHERE p.pos_team = 'UNK') AS BIGINT) AS unk_plays,
       CAST(COUNT(*) FILTER (WHERE p.pos_team IS NULL) AS BIGINT) AS null_plays,
       CAST(COUNT(*) FILTER (WHERE p.pos_team <> 'UNK' AND p.pos_team <> g.home_team
                              AND p.pos_team <> g.away_team) AS BIGINT) AS other_plays
FROM play p LEFT JOIN game g ON g.gsis_id = p.gsis_id
GROUP BY p.gsis_id, g.season_year, g.season_type, g.week
