-- Cleaned results joined to drivers, races, constructors, circuits and statuses,
-- with the dense rank of race dates (DuckDB dialect, over the raw tables).
-- needs: clean_circuits
WITH star AS (
    SELECT r.raceId, r.driverId, r.constructorId, r.grid, r.position, r.positionOrder, r.points,
           r.laps, r.fastestLap, r.rank,
           CASE WHEN regexp_matches(substr(r.fastestLapTime, 1, 5), '^[0-9]+:[0-9]+')
                THEN (CAST(regexp_extract(substr(r.fastestLapTime, 1, 5), '^([0-9]+):([0-9]+)', 1) AS BIGINT) * 60
                    + CAST(regexp_extract(substr(r.fastestLapTime, 1, 5), '^([0-9]+):([0-9]+)', 2) AS BIGINT)) * 1000
           END AS fastestLapTime,
           r.fastestLapSpeed, r.statusId,
           ((r.milliseconds % 86400000) + 86400000) % 86400000 AS f_time,
           d.forename, d.surname,
           CASE WHEN regexp_full_match(d.dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(d.dob, '%d/%m/%Y') AS DATE) END AS dob,
           d.nationality,
           ra.year AS race_year, ra.round AS race_round, ra.circuitId, ra.name AS race_name,
           ra.date AS race_date, ra.time AS race_time,
           co.name AS c_name, co.nationality AS c_nationality,
           ci.name, ci.location, ci.country, ci.lat, ci.lng,
           s.status
    FROM results r
    LEFT JOIN drivers d ON r.driverId = d.driverId
    LEFT JOIN races ra ON r.raceId = ra.raceId
    LEFT JOIN constructors co ON r.constructorId = co.constructorId
    LEFT JOIN clean_circuits ci ON ra.circuitId = ci.circuitId
    LEFT JOIN finish_status s ON r.statusId = s.statusId
)
SELECT *,
       CASE WHEN race_date IS NOT NULL
            THEN CAST(dense_rank() OVER (ORDER BY race_date NULLS LAST) AS INTEGER) END AS race_d_rank
FROM star
