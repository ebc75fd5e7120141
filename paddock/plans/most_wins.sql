-- Drivers with the most wins, top five with ties at the boundary (DuckDB dialect).
-- needs: master_table
WITH per_driver AS (
    SELECT forename, surname,
           count(*) FILTER (WHERE position = 1) AS total_wins,
           count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS total_podium,
           max(race_date) AS last_race,
           count(*) AS total_races
    FROM master_table GROUP BY forename, surname
)
SELECT surname, total_wins, total_podium, last_race, total_races,
       printf('%.1f%%', round_even(100.0 * total_wins / total_races, 1)) AS win_perc,
       printf('%.1f%%', round_even(100.0 * total_podium / total_races, 1)) AS podium_perc
FROM per_driver
WHERE total_wins >= coalesce((SELECT min(total_wins) FROM (
          SELECT total_wins FROM per_driver ORDER BY total_wins DESC LIMIT 5)
          HAVING count(*) >= 5), 0)
