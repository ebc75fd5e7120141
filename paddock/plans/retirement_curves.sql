-- Product-limit estimate of the laps that cars keep running, by decade and constructor.
WITH entries AS (
    SELECT year // 10 * 10 AS decade, constructorId, laps, positionText = 'R' AS retired FROM results JOIN races USING (raceId)
), steps AS (
    SELECT decade, constructorId, laps, count(*) AS retired,
           (SELECT count(*) FROM entries r
            WHERE r.decade = e.decade AND r.constructorId = e.constructorId AND r.laps >= e.laps) AS at_risk
    FROM entries e WHERE retired GROUP BY ALL
)
SELECT decade::int AS decade, constructorId, laps, at_risk, retired,
       product(1 - retired / at_risk) OVER (PARTITION BY decade, constructorId ORDER BY laps) AS running
FROM steps
