-- Podium count per race location for the top example driver label.
-- needs: career_table, example_drivers
SELECT (SELECT drv_name FROM example_drivers WHERE rn = 1) AS filter_value,
       coalesce(location, 'NA') || ', ' || coalesce(country, 'NA') AS race_location,
       count(*) AS podiums
FROM career_table
WHERE drv_name = (SELECT drv_name FROM example_drivers WHERE rn = 1) AND podium = 1
GROUP BY 2
