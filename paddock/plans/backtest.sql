-- Accuracy, no-information rate and sensitivity of each target race.
-- needs: master_table, asof_history, asof_features, predict_podium, confusion_metrics
SELECT m.raceId AS test_race,
       (SELECT CAST(max(nr_id_rank) AS INTEGER) FROM asof_features a WHERE a.raceId = m.raceId) AS race_rank,
       accuracy, no_info, sensitivity AS sensi
FROM confusion_metrics m
