-- Career wins, podiums and points per full name for the chosen name lists.
-- needs: chosen_drivers
SELECT d.forename, d.surname,
       count(*) FILTER (WHERE r.position = 1) AS career_wins,
       count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS career_podium,
       sum(r.points) AS total_points
FROM results r JOIN drivers d ON r.driverId = d.driverId
WHERE d.forename IN (SELECT forename FROM chosen_drivers)
  AND d.surname IN (SELECT surname FROM chosen_drivers)
GROUP BY d.forename, d.surname
