-- Podium count per coordinate for the top example driver label.
-- needs: career_table, example_drivers
SELECT lng, lat, count(*) AS podiums FROM career_table
WHERE drv_name = (SELECT drv_name FROM example_drivers WHERE rn = 1) AND podium = 1
GROUP BY lng, lat
