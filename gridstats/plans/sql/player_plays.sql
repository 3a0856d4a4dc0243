-- What each player of a position did on their own club's offensive plays.
WITH season AS ({season_plays}),
roster AS (SELECT player_id, full_name, position FROM player WHERE position = '{position}'),
credits AS (SELECT * EXCLUDE (drive_id), team AS pos_team FROM play_player)
SELECT gsis_id, drive_id, play_id, player_id, full_name, position, team, pos_team, year, week, season_type,
       first_down, passing_first_down, penalty, rushing_first_down, third_down_att, third_down_conv, third_down_failed,
       counters.passing_cmp_air_yds, counters.passing_incmp_air_yds,
       receiving_rec, receiving_tar, receiving_tds, receiving_twopta, receiving_twoptm, receiving_twoptmissed,
       receiving_yac_yds, receiving_yds, rushing_att, rushing_loss, rushing_loss_yds, rushing_tds,
       rushing_twopta, rushing_twoptm, rushing_twoptmissed, rushing_yds,
       receiving_yds + rushing_yds AS total_yds,
       counters.passing_cmp_air_yds + counters.passing_incmp_air_yds AS depth_of_tar,
       rushing_tds + receiving_tds AS total_tds
FROM season JOIN credits USING (gsis_id, play_id, pos_team) JOIN roster USING (player_id)
