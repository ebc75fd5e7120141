-- Median finishing time per year at the circuit names with the three largest race counts.
-- needs: master_table
WITH counts AS (
    SELECT name, count(DISTINCT raceId) AS total_races FROM master_table GROUP BY name
), kept AS (
    SELECT * FROM counts WHERE total_races >= (
        SELECT min(total_races) FROM (SELECT DISTINCT total_races FROM counts
                                      ORDER BY total_races DESC LIMIT 3))
)
SELECT m.name, m.race_year, k.total_races, median(m.f_time)::DOUBLE AS med_time
FROM master_table m JOIN kept k ON m.name IS NOT DISTINCT FROM k.name
GROUP BY m.name, m.race_year, k.total_races
