-- Cumulative podium leaderboard of the ten leading values of each dimension.
-- needs: career_table
WITH rows AS (
    SELECT 'nationality' AS dim, nationality AS value, race_year, podium FROM career_table
    UNION ALL SELECT 'c_name', c_name, race_year, podium FROM career_table
    UNION ALL SELECT 'drv_name', drv_name, race_year, podium FROM career_table
), totals AS (
    SELECT dim, value, sum(podium) AS total FROM rows GROUP BY dim, value
), top AS (
    SELECT dim, value FROM (
        SELECT *, row_number() OVER (PARTITION BY dim ORDER BY total DESC, value COLLATE "C" NULLS FIRST) AS rn
        FROM totals) WHERE rn <= 10
), yearly AS (
    SELECT r.dim, r.value, r.race_year, sum(r.podium) AS p
    FROM rows r JOIN top t ON r.dim = t.dim AND r.value IS NOT DISTINCT FROM t.value
    GROUP BY ALL
), years AS (SELECT DISTINCT dim, race_year FROM yearly)
SELECT t.dim, t.value, y.race_year, CAST(coalesce(yl.p, 0) AS BIGINT) AS podiums,
       CAST(sum(coalesce(yl.p, 0)) OVER (PARTITION BY t.dim, t.value ORDER BY y.race_year) AS BIGINT) AS cumulative_podiums
FROM top t JOIN years y ON t.dim = y.dim
LEFT JOIN yearly yl ON yl.dim = t.dim AND yl.value IS NOT DISTINCT FROM t.value AND yl.race_year = y.race_year
