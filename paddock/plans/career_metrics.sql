-- Total races, podiums and wins of the example drivers, three ordered rows each.
-- needs: career_table, example_drivers
WITH t AS (
    SELECT drv_name, count(DISTINCT raceId) AS r, sum(podium) AS p, sum(win) AS w
    FROM career_table WHERE drv_name IN (SELECT drv_name FROM example_drivers) GROUP BY drv_name
)
SELECT drv_name, 'Total Races' AS metric, CAST(r AS BIGINT) AS value, 1 AS metric_order FROM t
UNION ALL SELECT drv_name, 'Total Podiums', CAST(p AS BIGINT), 2 FROM t
UNION ALL SELECT drv_name, 'Total Wins', CAST(w AS BIGINT), 3 FROM t
