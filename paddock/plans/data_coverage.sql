-- Earliest race date covered by laps, by pit stops and by the calendar (strict minimum).
SELECT 'lap_times' AS source,
       CASE WHEN count(ra.date) = count(*) THEN min(ra.date) END AS oldest_race
FROM (SELECT DISTINCT raceId FROM lap_times) l LEFT JOIN races ra ON l.raceId = ra.raceId
UNION ALL
SELECT 'pit_stops', CASE WHEN count(ra.date) = count(*) THEN min(ra.date) END
FROM (SELECT DISTINCT raceId FROM pit_stops) p LEFT JOIN races ra ON p.raceId = ra.raceId
UNION ALL
SELECT 'races', min(date) FROM races
