-- Air yards of caught passes per player-week: receiving yards minus yards after catch.
WITH pw AS ({player_week_totals})
SELECT full_name, team, year, week, receiving_rec, receiving_yds, receiving_yac_yds,
       receiving_yds - receiving_yac_yds AS depth_of_rec,
       CAST(receiving_yds - receiving_yac_yds AS DOUBLE) / NULLIF(receiving_rec, 0) AS avg_depth_of_caught
FROM pw
