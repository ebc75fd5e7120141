-- Driver and constructor standings after every race date of each season.
WITH entries AS (
    SELECT k.kind, r.year, r.date AS race_date, CASE k.kind WHEN 'driver' THEN s.driverId ELSE s.constructorId END AS id,
           s.points, s.position
    FROM results s JOIN races r ON s.raceId = r.raceId
    CROSS JOIN (VALUES ('driver'), ('constructor')) k(kind)
    WHERE r.year IS NOT NULL AND r.date IS NOT NULL
), dates AS (
    SELECT DISTINCT year, race_date FROM entries
), standings AS (
    SELECT e.kind, d.year, d.race_date, e.id, round(coalesce(sum(e.points), 0), 2) AS points,
           count(*) FILTER (WHERE e.position = 1) AS wins
    FROM dates d JOIN entries e ON e.year = d.year AND e.race_date <= d.race_date
    GROUP BY ALL
)
SELECT *, CAST(rank() OVER (PARTITION BY kind, year, race_date ORDER BY points DESC, wins DESC) AS INTEGER) AS position
FROM standings
