-- Per lap of the example race: both drivers' lap times and strict running totals (ms).
-- needs: lap_detail, example_race
WITH per_lap AS (
    SELECT lap,
           max(l_time) FILTER (WHERE driverId = (SELECT d1 FROM example_race)) AS t1,
           max(l_time) FILTER (WHERE driverId = (SELECT d2 FROM example_race)) AS t2
    FROM lap_detail
    WHERE raceId = (SELECT raceId FROM example_race)
      AND driverId IN ((SELECT d1 FROM example_race), (SELECT d2 FROM example_race))
    GROUP BY lap
)
SELECT lap, t1, t2,
       CASE WHEN max(CASE WHEN t1 IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(t1) OVER w END AS s1,
       CASE WHEN max(CASE WHEN t2 IS NULL THEN 1 ELSE 0 END) OVER w = 0 THEN sum(t2) OVER w END AS s2
FROM per_lap
WINDOW w AS (ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
