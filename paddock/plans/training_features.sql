-- One training row per driver from races before the cutoff: history is dates 1..n-2,
-- label from date n-1, grid from date n, career from date 1 to date n.
-- needs: master_table
WITH rows AS (
    SELECT * FROM master_table
    WHERE dob IS NOT NULL
      AND race_d_rank < (SELECT min(race_d_rank) FROM master_table WHERE year(race_date) >= 1998)
), dates AS (
    SELECT driverId, race_date, max(grid) AS g,
           max(CASE WHEN positionOrder BETWEEN 1 AND 3 THEN 1 ELSE 0 END) AS p, max(raceId) AS rid,
           row_number() OVER (PARTITION BY driverId ORDER BY race_date) AS k,
           count(*) OVER (PARTITION BY driverId) AS n
    FROM rows GROUP BY driverId, race_date
), info AS (
    SELECT driverId, min(race_date) AS s,
           max(race_date) FILTER (WHERE k = n) AS e,
           max(g) FILTER (WHERE k = n) AS nr_grid,
           max(p) FILTER (WHERE k = n - 1) AS nr_podium,
           max(rid) FILTER (WHERE k = n - 1) AS nr_id,
           max(race_date) FILTER (WHERE k = n - 2) AS cut_date
    FROM dates GROUP BY driverId HAVING max(n) >= 3
), hist AS (
    SELECT r.driverId, max(r.forename) AS forename, max(r.surname) AS surname,
           median(r.positionOrder) AS med_position, sum(r.points) AS total_points,
           count(*) FILTER (WHERE r.positionOrder BETWEEN 1 AND 3) AS total_podium,
           count(DISTINCT r.raceId) AS races
    FROM rows r JOIN info i ON r.driverId = i.driverId WHERE r.race_date <= i.cut_date
    GROUP BY r.driverId
), y0 AS (
    SELECT i.*, h.forename, h.surname, h.med_position, h.total_points, h.total_podium, h.races,
           year(e) - year(s) AS span
    FROM info i JOIN hist h ON i.driverId = h.driverId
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
SELECT driverId, forename, surname, CAST(med_position AS DOUBLE) AS med_position, total_points,
       total_podium, total_podium / races AS podium_perc,
       whole + datediff('day', a0, e) / datediff('day', a0, a1) AS nr_career_y,
       nr_grid, nr_id, CAST(nr_podium AS INTEGER) AS nr_podium
FROM y2
