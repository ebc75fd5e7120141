-- Distinct driver labels of the career table in binary order.
-- needs: career_table
SELECT value, CAST(row_number() OVER (ORDER BY value COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT drv_name AS value FROM career_table WHERE drv_name IS NOT NULL)
