-- Constructor labels over all drivers, placed by their mean number of rows per driver and constructor.
-- needs: career_table
SELECT label, avg(n) AS mean_n, CAST(row_number() OVER (ORDER BY avg(n), label) AS INTEGER) AS position
FROM (SELECT n, CASE WHEN n / sum(n) OVER (PARTITION BY drv_name) < 0.2 THEN 'Other' ELSE c_name END AS label
      FROM (SELECT drv_name, c_name, count(*) AS n FROM career_table GROUP BY drv_name, c_name))
WHERE label IS NOT NULL
GROUP BY label
