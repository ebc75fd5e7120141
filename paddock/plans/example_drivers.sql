-- Example driver labels: the two with the most career rows, ties by label.
-- needs: career_table
SELECT drv_name, row_number() OVER (ORDER BY count(*) DESC, drv_name) AS rn
FROM career_table GROUP BY drv_name ORDER BY rn LIMIT 2
