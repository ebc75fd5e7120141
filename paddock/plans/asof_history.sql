-- Brute-force point-in-time features of every starter of every race: each target
-- (race, driver) joined to all of the driver's rows on strictly earlier dates.
-- needs: master_table
WITH rows AS (SELECT * FROM master_table WHERE dob IS NOT NULL),
targets AS (
    SELECT raceId, driverId, race_d_rank AS t, max(grid) AS nr_grid,
           max(CASE WHEN positionOrder BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS nr_podium,
           max(forename) AS forename, max(surname) AS surname
    FROM rows GROUP BY raceId, driverId, race_d_rank
    HAVING max(CASE WHEN grid <> 0 THEN 1 ELSE 0 END) = 1
), firsts AS (
    SELECT driverId, min(race_date) AS s FROM rows GROUP BY driverId
), hist AS (
    SELECT t.raceId, t.driverId, median(h.positionOrder) AS med_position, sum(h.points) AS total_points,
           count(*) FILTER (WHERE h.positionOrder BETWEEN 1 AND 3) AS total_podium,
           count(DISTINCT h.raceId) AS races, max(h.race_date) AS e
    FROM targets t JOIN rows h ON h.driverId = t.driverId AND h.race_d_rank < t.t
    GROUP BY t.raceId, t.driverId
), y0 AS (
    SELECT t.*, h.med_position, h.total_points, h.total_podium, h.races, f.s, h.e,
           year(h.e) - year(f.s) AS span
    FROM targets t JOIN hist h ON t.raceId = h.raceId AND t.driverId = h.driverId
    JOIN firsts f ON f.driverId = t.driverId
), y1 AS (
    SELECT *, CASE WHEN (CASE WHEN month(s) = 2 AND day(s) = 29
                   AND NOT (((year(s) + span) % 4 = 0 AND (year(s) + span) % 100 <> 0) OR (year(s) + span) % 400 = 0)
                   THEN make_date(year(s) + span, 3, 1) ELSE make_date(year(s) + span, month(s), day(s)) END) > e
              THEN span - 1 ELSE span END AS whole
    FROM y0
), y2 AS (
    SELECT *,
           CASE WHEN month(s) = 2 AND day(s) = 29
                 AND NOT (((year(s) + whole) % 4 = 0 AND (year(s) + whole) % 100 <> 0) OR (year(s) + whole) % 400 = 0)
                THEN make_date(year(s) + whole, 3, 1) ELSE make_date(year(s) + whole, month(s), day(s)) END AS a0,
           CASE WHEN month(s) = 2 AND day(s) = 29
                 AND NOT (((year(s) + whole + 1) % 4 = 0 AND (year(s) + whole + 1) % 100 <> 0) OR (year(s) + whole + 1) % 400 = 0)
                THEN make_date(year(s) + whole + 1, 3, 1) ELSE make_date(year(s) + whole + 1, month(s), day(s)) END AS a1
    FROM y1
)
SELECT raceId, CAST(t AS INTEGER) AS nr_id_rank, driverId, forename, surname,
       CAST(med_position AS DOUBLE) AS med_position, total_points, total_podium,
       total_podium / races AS podium_perc,
       whole + datediff('day', a0, e) / datediff('day', a0, a1) AS nr_career_y,
       nr_grid, nr_podium
FROM y2
