-- Credits of named players on their own club's offensive plays, with down and yards to the goal; position '*' means all.
WITH season AS (
  SELECT *, TRY_CAST(regexp_extract(yardline, '^(OWN|OPP) ([0-9]+)$', 2) AS INTEGER) AS line FROM ({season_plays})
),
roster AS (
  SELECT player_id, full_name, position FROM player
  WHERE full_name IS NOT NULL AND '{position}' IN ('*', position)
),
credits AS (SELECT * EXCLUDE (drive_id), team AS pos_team FROM play_player)
SELECT gsis_id, play_id, full_name, position, team, year, week, down, yardline,
       CASE left(yardline, 3) WHEN 'MID' THEN 50 WHEN 'OPP' THEN line WHEN 'OWN' THEN 100 - line END AS to_goal,
       receiving_rec, receiving_tar, receiving_tds, receiving_twoptm, receiving_yds,
       rushing_att, rushing_tds, rushing_twoptm, rushing_yds
FROM season JOIN credits USING (gsis_id, play_id, pos_team) JOIN roster USING (player_id)
