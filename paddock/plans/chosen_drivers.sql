-- Default example drivers: the two with the most results rows, ties by id.
SELECT r.driverId, d.forename, d.surname
FROM (SELECT driverId, count(*) AS n FROM results GROUP BY driverId
      ORDER BY n DESC, driverId LIMIT 2) r
JOIN drivers d ON d.driverId = r.driverId
