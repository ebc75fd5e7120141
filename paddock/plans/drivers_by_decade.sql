-- Distinct drivers who raced in each decade.
-- needs: master_table
SELECT CAST(CASE WHEN race_year BETWEEN 1950 AND 2019 THEN race_year - race_year % 10 END AS INTEGER) AS decade,
       count(DISTINCT driverId) AS driver_count
FROM master_table GROUP BY 1
