-- Raw rows breaking each data-quality rule of the archive.
-- needs: clean_circuits
WITH valid_laps AS (
    SELECT raceId, driverId, lap FROM lap_times GROUP BY raceId, driverId, lap
), valid_stops AS (
    SELECT raceId, driverId, stop, arg_max(duration, loaded_at) AS duration
    FROM pit_stops GROUP BY raceId, driverId, stop
)
SELECT 'results_orphan_race' AS rule, count(*) AS bad_rows FROM results WHERE raceId NOT IN (SELECT raceId FROM races)
UNION ALL SELECT 'results_orphan_driver', count(*) FROM results WHERE driverId NOT IN (SELECT driverId FROM drivers)
UNION ALL SELECT 'results_unknown_status', count(*) FROM results WHERE statusId NOT IN (SELECT statusId FROM finish_status)
UNION ALL SELECT 'results_repeat_entry', coalesce(sum(n), 0) FROM (
    SELECT count(*) AS n FROM results GROUP BY raceId, driverId HAVING count(*) > 1)
UNION ALL SELECT 'laps_repeated', (SELECT count(*) FROM lap_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times))
UNION ALL SELECT 'laps_superseded', (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) - (SELECT count(*) FROM valid_laps)
UNION ALL SELECT 'laps_without_result', count(*) FROM valid_laps l
    WHERE NOT EXISTS (SELECT 1 FROM results r WHERE r.raceId = l.raceId AND r.driverId = l.driverId)
UNION ALL SELECT 'stops_repeated', (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops))
UNION ALL SELECT 'stops_nonnumeric_duration', count(*) FROM valid_stops
    WHERE NOT regexp_full_match(trim(duration), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
UNION ALL SELECT 'drivers_null_dob', count(*) FROM drivers WHERE dob IS NULL
UNION ALL SELECT 'drivers_bad_dob', count(*) FROM drivers WHERE dob IS NOT NULL
    AND (NOT regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') OR try_strptime(dob, '%d/%m/%Y') IS NULL)
UNION ALL SELECT 'races_without_results', count(*) FROM races WHERE raceId NOT IN (SELECT raceId FROM results)
UNION ALL SELECT 'circuits_broken_encoding', count(*) FROM circuits c JOIN clean_circuits k ON c.circuitId = k.circuitId
    WHERE c.name <> k.name OR c.location <> k.location
