-- Rows read and written per raw table; feeds are written as their valid rows.
SELECT 'races' AS table_name, count(*) AS rows_read, count(*) AS rows_written FROM races
UNION ALL SELECT 'results', count(*), count(*) FROM results
UNION ALL SELECT 'lap_times', (SELECT count(*) FROM lap_times),
    (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, lap FROM lap_times))
UNION ALL SELECT 'pit_stops', (SELECT count(*) FROM pit_stops),
    (SELECT count(*) FROM (SELECT DISTINCT raceId, driverId, stop FROM pit_stops))
UNION ALL SELECT 'drivers', count(*), count(*) FROM drivers
UNION ALL SELECT 'circuits', count(*), count(*) FROM circuits
UNION ALL SELECT 'constructors', count(*), count(*) FROM constructors
UNION ALL SELECT 'finish_status', count(*), count(*) FROM finish_status
UNION ALL SELECT 'european_countries', count(*), count(*) FROM european_countries
