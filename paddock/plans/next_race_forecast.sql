-- Podium probability of every active driver's next race, from all of their results so far.
-- needs: master_table
WITH rows AS (
    SELECT * FROM master_table WHERE dob IS NOT NULL AND race_date IS NOT NULL
), careers AS (
    SELECT driverId, max(forename) AS forename, max(surname) AS surname, max(race_date) AS last_race,
           median(positionOrder)::double AS med_position, sum(points) AS total_points,
           count(*) FILTER (WHERE positionOrder BETWEEN 1 AND 3) AS total_podium,
           count(*) FILTER (WHERE positionOrder BETWEEN 1 AND 3) / count(DISTINCT raceId) AS podium_perc,
           min(race_date) AS s, max(race_date) FILTER (WHERE grid <> 0) AS start_date
    FROM rows GROUP BY driverId HAVING max(race_year) = (SELECT max(race_year) FROM rows)
), whole AS (
    SELECT *, (SELECT max(k) FROM range(100) t(k) WHERE s + to_years(k::int)
               + CASE WHEN strftime(s, '%m%d') = '0229' AND strftime(s + to_years(k::int), '%m%d') = '0228' THEN INTERVAL 1 DAY
                 ELSE INTERVAL 0 DAY END <= last_race) AS years
    FROM careers
), anniversaries AS (
    SELECT *, s + to_years(years::int) + CASE WHEN strftime(s, '%m%d') = '0229'
                AND strftime(s + to_years(years::int), '%m%d') = '0228' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS a0,
           s + to_years(years::int + 1) + CASE WHEN strftime(s, '%m%d') = '0229'
                AND strftime(s + to_years(years::int + 1), '%m%d') = '0228' THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS a1
    FROM whole
), features AS (
    SELECT c.*, years + datediff('day', a0, last_race) / datediff('day', a0, a1) AS nr_career_y,
           (SELECT max(grid) FROM rows r WHERE r.driverId = c.driverId AND r.race_date = c.start_date) AS nr_grid
    FROM anniversaries c WHERE start_date IS NOT NULL
)
SELECT driverId, forename, surname, last_race, med_position, total_points, total_podium, podium_perc, nr_career_y, nr_grid,
       1 / (1 + exp(-(-1.680971 - 0.080411 * med_position - 0.001978 * total_points
                      + 4.023587 * podium_perc + 0.103337 * nr_career_y - 0.101262 * nr_grid))) AS pred
FROM features
