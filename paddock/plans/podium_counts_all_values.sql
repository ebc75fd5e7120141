-- Podium counts per coordinate for every value of every dashboard dimension.
-- needs: career_table
SELECT dim, value, lng, lat, count(*) AS podiums FROM (
    SELECT 'drv_name' AS dim, drv_name AS value, lng, lat FROM career_table WHERE podium = 1
    UNION ALL SELECT 'nationality', nationality, lng, lat FROM career_table WHERE podium = 1
    UNION ALL SELECT 'c_name', c_name, lng, lat FROM career_table WHERE podium = 1
    UNION ALL SELECT 'ra_group', ra_group, lng, lat FROM career_table WHERE podium = 1)
GROUP BY ALL
