-- Rows and share per constructor for the two example drivers; shares under 0.2 are Other.
-- needs: career_table, example_drivers
SELECT drv_name, c_name, CASE WHEN share < 0.2 THEN 'Other' ELSE c_name END AS label, n, share
FROM (SELECT drv_name, c_name, count(*) AS n,
             count(*) / sum(count(*)) OVER (PARTITION BY drv_name) AS share
      FROM career_table WHERE drv_name IN (SELECT drv_name FROM example_drivers)
      GROUP BY drv_name, c_name)
