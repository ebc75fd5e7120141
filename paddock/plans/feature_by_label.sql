-- Box statistics of the grid feature per podium label of the training rows.
-- needs: master_table, training_features
WITH v AS (SELECT nr_podium, CAST(nr_grid AS DOUBLE) AS x FROM training_features WHERE nr_grid IS NOT NULL),
q AS (
    SELECT nr_podium, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM v GROUP BY nr_podium
)
SELECT q.nr_podium, q.n,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS lower_whisker, q1, median, q3,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN v ON q.nr_podium IS NOT DISTINCT FROM v.nr_podium
GROUP BY q.nr_podium, q.n, q1, median, q3
