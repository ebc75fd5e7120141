-- Lap times of the example race's two drivers, in long form.
-- needs: lap_detail, example_race
SELECT driverId, drv_name, lap, l_time FROM lap_detail
WHERE raceId = (SELECT raceId FROM example_race)
  AND driverId IN ((SELECT d1 FROM example_race), (SELECT d2 FROM example_race))
