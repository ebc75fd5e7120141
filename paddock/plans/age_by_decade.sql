-- Box statistics of race-day age per decade (every master row is one observation).
-- needs: master_table, race_ages
WITH v AS (
    SELECT CASE WHEN race_year BETWEEN 1950 AND 2019 THEN race_year - race_year % 10 END AS decade,
           race_age AS x
    FROM race_ages WHERE race_age IS NOT NULL
), q AS (
    SELECT decade, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY decade
)
SELECT CAST(q.decade AS INTEGER) AS decade, q.n,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, q1, median, q3,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.decade IS NOT DISTINCT FROM v.decade
GROUP BY q.decade, q.n, q1, median, q3
