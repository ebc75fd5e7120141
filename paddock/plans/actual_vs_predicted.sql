-- Actual podium of the example target race, then the predicted one, with constructors.
-- needs: master_table, asof_history, asof_features, predict_podium, example_target_race
WITH p AS (
    SELECT p.*, a.forename, a.surname FROM predict_podium p
    JOIN asof_features a ON a.raceId = p.raceId AND a.driverId = p.driverId
    WHERE p.raceId = (SELECT raceId FROM example_target_race)
), tagged AS (
    SELECT 'actual' AS source, * FROM p WHERE nr_podium = 1
    UNION ALL SELECT 'predicted' AS source, * FROM p WHERE pred_podium = 1
)
SELECT t.source, t.raceId, t.driverId, t.forename, t.surname, m.c_name, t.pred, t.pred_podium, t.nr_podium
FROM tagged t JOIN master_table m ON m.raceId = t.raceId AND m.driverId = t.driverId
