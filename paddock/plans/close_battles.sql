-- Runs of three laps or more on which two drivers were neighbours within a second.
-- needs: lap_running_totals
WITH places AS (
    SELECT raceId, lap, driverId, running_total_ms AS total,
           row_number() OVER (PARTITION BY raceId, lap ORDER BY running_total_ms, driverId) AS place
    FROM lap_running_totals WHERE running_total_ms IS NOT NULL
), pairs AS (
    SELECT a.raceId, a.lap, least(a.driverId, b.driverId) AS d1, greatest(a.driverId, b.driverId) AS d2,
           a.driverId < b.driverId AS first_leads, b.total - a.total AS gap
    FROM places a JOIN places b ON a.raceId = b.raceId AND a.lap = b.lap AND b.place = a.place + 1
    WHERE b.total - a.total <= 1000
), linked AS (
    SELECT p.*, q.first_leads <> p.first_leads AS changed, q.lap IS NULL AS starts
    FROM pairs p LEFT JOIN pairs q ON q.raceId = p.raceId AND q.d1 = p.d1 AND q.d2 = p.d2 AND q.lap = p.lap - 1
), runs AS (
    SELECT *, sum(starts::int) OVER (PARTITION BY raceId, d1, d2 ORDER BY lap) AS run FROM linked
)
SELECT raceId, d1, d2, min(lap) AS first_lap, max(lap) AS last_lap, min(gap) AS min_gap,
       count(*) FILTER (WHERE changed) AS lead_changes
FROM runs GROUP BY raceId, d1, d2, run HAVING count(*) >= 3
