-- What each club did on its offensive plays, and against whom.
WITH season AS ({season_plays})
SELECT gsis_id, drive_id, play_id, year, week, pos_team,
       IF(pos_team = home_team, away_team, home_team) AS opp_team, 1 AS play_count,
       first_down, passing_first_down, rushing_first_down, fourth_down_att, fourth_down_conv,
       third_down_att, third_down_conv,
       counters.rushing_att, counters.rushing_yds, counters.rushing_tds, counters.passing_att,
       counters.passing_yds, counters.passing_tds, counters.receiving_yds, counters.receiving_tds,
       counters.receiving_yds + counters.rushing_yds AS total_offense_yds,
       counters.receiving_tds + counters.rushing_tds AS total_offense_tds
FROM season
WHERE pos_team <> 'UNK'
