-- Overtakes per lap: every pair of drivers with both laps, compared directly.
-- needs: clean_lap_times, clean_pit_stops
WITH moves AS (
    SELECT n.raceId, n.lap, n.driverId, b.position AS before, n.position AS now,
           EXISTS (SELECT 1 FROM clean_pit_stops s WHERE s.raceId = n.raceId AND s.driverId = n.driverId
                   AND s.lap BETWEEN n.lap - 1 AND n.lap) AS stopped
    FROM clean_lap_times n JOIN clean_lap_times b
      ON b.raceId = n.raceId AND b.driverId = n.driverId AND b.lap = n.lap - 1
), passes AS (
    SELECT x.raceId, x.lap, count(*) AS passes, count(*) FILTER (WHERE x.stopped OR y.stopped) AS pit_passes
    FROM moves x JOIN moves y ON x.raceId = y.raceId AND x.lap = y.lap AND x.before > y.before AND x.now < y.now
    GROUP BY ALL
), laps AS (
    SELECT raceId, lap, count(*) AS drivers FROM moves GROUP BY ALL HAVING count(*) > 1
)
SELECT raceId, lap, drivers, coalesce(passes, 0) AS passes,
       CASE WHEN raceId IN (SELECT raceId FROM clean_pit_stops) THEN coalesce(pit_passes, 0) END AS pit_passes
FROM laps LEFT JOIN passes USING (raceId, lap)
