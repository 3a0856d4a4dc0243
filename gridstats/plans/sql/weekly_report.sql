-- The weekly report: three running-back boards and the team offense ranking, one row per measure.
WITH pw AS ({player_week_totals}),
boards AS (
  SELECT 'rb_total_yds' AS section, CAST(total_yds AS DOUBLE) AS sort_value, * FROM pw
  UNION ALL SELECT 'rb_receiving_rec', CAST(receiving_rec AS DOUBLE), * FROM pw
  UNION ALL SELECT 'rb_receiving_tar', CAST(receiving_tar AS DOUBLE), * FROM pw
),
ranked AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY section
           ORDER BY sort_value DESC NULLS LAST, full_name, team, year, week) AS INTEGER) AS rank
  FROM boards
),
player_rows AS (
  SELECT section, rank, full_name AS name, team, year, week,
         UNNEST(CASE section
           WHEN 'rb_receiving_rec' THEN [
             struct_pack(measure := 'receiving_rec', value := CAST(receiving_rec AS DOUBLE)),
             struct_pack(measure := 'rushing_att', value := CAST(rushing_att AS DOUBLE)),
             struct_pack(measure := 'rushing_yds', value := CAST(rushing_yds AS DOUBLE)),
             struct_pack(measure := 'rushing_tds', value := CAST(rushing_tds AS DOUBLE)),
             struct_pack(measure := 'receiving_yds', value := CAST(receiving_yds AS DOUBLE)),
             struct_pack(measure := 'receiving_tds', value := CAST(receiving_tds AS DOUBLE))]
           ELSE [
             struct_pack(measure := CASE section WHEN 'rb_total_yds' THEN 'total_yds' ELSE 'receiving_tar' END,
                         value := sort_value),
             struct_pack(measure := 'rushing_att', value := CAST(rushing_att AS DOUBLE)),
             struct_pack(measure := 'rushing_yds', value := CAST(rushing_yds AS DOUBLE)),
             struct_pack(measure := 'rushing_tds', value := CAST(rushing_tds AS DOUBLE)),
             struct_pack(measure := 'receiving_rec', value := CAST(receiving_rec AS DOUBLE)),
             struct_pack(measure := 'receiving_yds', value := CAST(receiving_yds AS DOUBLE)),
             struct_pack(measure := 'receiving_tds', value := CAST(receiving_tds AS DOUBLE))]
         END) AS m
  FROM ranked
  WHERE rank <= 30
),
team_rows AS (
  SELECT 'team_offense' AS section, rank, CAST(NULL AS VARCHAR) AS name, pos_team AS team, year, week,
         UNNEST([
           struct_pack(measure := 'total_offense_yds', value := CAST(total_offense_yds AS DOUBLE)),
           struct_pack(measure := 'total_offense_tds', value := CAST(total_offense_tds AS DOUBLE)),
           struct_pack(measure := 'play_count', value := CAST(play_count AS DOUBLE)),
           struct_pack(measure := 'first_down', value := CAST(first_down AS DOUBLE)),
           struct_pack(measure := 'rush_pct', value := rush_pct),
           struct_pack(measure := 'rushing_yds', value := CAST(rushing_yds AS DOUBLE)),
           struct_pack(measure := 'rushing_tds', value := CAST(rushing_tds AS DOUBLE)),
           struct_pack(measure := 'pass_pct', value := pass_pct),
           struct_pack(measure := 'passing_yds', value := CAST(passing_yds AS DOUBLE)),
           struct_pack(measure := 'passing_tds', value := CAST(passing_tds AS DOUBLE))]) AS m
  FROM ({team_offense_ranking}) t
)
SELECT section, rank, m.measure AS measure, name, team, year, week, m.value AS value FROM player_rows
UNION ALL
SELECT section, rank, m.measure, name, team, year, week, m.value FROM team_rows
