-- Kicker, returner and first penalty parsed from each play's description.
WITH facts AS (
  SELECT gsis_id, play_id, note,
         NULLIF(regexp_extract(description, '(\d+-\S+) (kickoff|punt|fg|xp) play', 2), '') AS kick_kind,
         NULLIF(regexp_extract(description, '(\d+-\S+) (kickoff|punt|fg|xp) play', 1), '') AS kicker,
         NULLIF(regexp_extract(description, ', (\d+-\S+) on the return', 1), '') AS returner,
         NULLIF(regexp_extract(description, 'PENALTY on ([A-Z]+)-(\d+-[^,]+), ([^,]+), (-?\d+) yards', 1), '') AS penalty_team,
         NULLIF(regexp_extract(description, 'PENALTY on ([A-Z]+)-(\d+-[^,]+), ([^,]+), (-?\d+) yards', 2), '') AS penalty_player,
         NULLIF(regexp_extract(description, 'PENALTY on ([A-Z]+)-(\d+-[^,]+), ([^,]+), (-?\d+) yards', 3), '') AS penalty_type,
         CAST(NULLIF(regexp_extract(description, 'PENALTY on ([A-Z]+)-(\d+-[^,]+), ([^,]+), (-?\d+) yards', 4), '') AS INTEGER) AS penalty_yards,
         CAST(len(regexp_extract_all(description, 'PENALTY on ')) AS INTEGER) AS penalties
  FROM play
)
SELECT * FROM facts WHERE kicker IS NOT NULL OR returner IS NOT NULL OR penalties > 0
