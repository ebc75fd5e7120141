-- Predicted podium: starters holding one of their race's three highest distinct probabilities.
-- needs: master_table, asof_history, asof_features
WITH scored AS (
    SELECT raceId, driverId, nr_podium,
           1.0 / (1.0 + exp(-(-1.680971 - 0.080411 * med_position - 0.001978 * total_points
                              + 4.023587 * podium_perc + 0.103337 * nr_career_y - 0.101262 * nr_grid))) AS pred
    FROM asof_features
), ranked AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY raceId ORDER BY pred) AS INTEGER) AS p_rank FROM scored
), maxed AS (
    SELECT *, max(p_rank) OVER (PARTITION BY raceId) AS p_max FROM ranked
)
SELECT raceId, driverId, pred, p_rank, p_max,
       CASE WHEN p_rank > p_max - 3 THEN 1 ELSE 0 END AS pred_podium, nr_podium
FROM maxed
