-- Each decade's constructors with the three largest distinct podium counts,
-- with all-time totals; Cooper-Climax removed after ranking.
-- needs: master_table
WITH per_decade AS (
    SELECT c_name,
           CASE WHEN race_year BETWEEN 1950 AND 2019 THEN race_year - race_year % 10 END AS decade,
           count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS decade_podium
    FROM master_table GROUP BY ALL
), ranked AS (
    SELECT *, sum(decade_podium) OVER (PARTITION BY c_name) AS total_podium,
              dense_rank() OVER (PARTITION BY decade ORDER BY decade_podium DESC) AS rk
    FROM per_decade
)
SELECT c_name, CAST(decade AS INTEGER) AS decade, decade_podium, CAST(total_podium AS BIGINT) AS total_podium
FROM ranked WHERE rk <= 3 AND c_name IS DISTINCT FROM 'Cooper-Climax'
