-- Podium probability of each target starter from the published coefficients.
-- needs: master_table, asof_history, asof_features
SELECT raceId, driverId, nr_id_rank,
       1.0 / (1.0 + exp(-(-1.680971 - 0.080411 * med_position - 0.001978 * total_points
                          + 4.023587 * podium_perc + 0.103337 * nr_career_y - 0.101262 * nr_grid))) AS pred
FROM asof_features
