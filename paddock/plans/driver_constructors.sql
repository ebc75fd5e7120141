-- Distinct constructor names the chosen drivers raced for.
-- needs: chosen_drivers
SELECT DISTINCT c.name AS c_name, d.forename, d.surname
FROM results r
LEFT JOIN drivers d ON r.driverId = d.driverId
LEFT JOIN constructors c ON r.constructorId = c.constructorId
WHERE r.driverId IN (SELECT driverId FROM chosen_drivers)
