-- Example parameters: the latest-dated race with lap data (smallest raceId on ties)
-- and its first two drivers by finishing position (nulls last, then id).
-- needs: lap_detail
WITH race AS (
    SELECT raceId, race_location, race_date FROM lap_detail WHERE race_date IS NOT NULL
    ORDER BY race_date DESC, raceId LIMIT 1
), drivers AS (
    SELECT driverId, row_number() OVER (ORDER BY min(f_position) NULLS LAST, driverId) AS rn
    FROM lap_detail WHERE raceId = (SELECT raceId FROM race) GROUP BY driverId
)
SELECT r.raceId, r.race_location, r.race_date,
       (SELECT driverId FROM drivers WHERE rn = 1) AS d1,
       (SELECT driverId FROM drivers WHERE rn = 2) AS d2
FROM race r
