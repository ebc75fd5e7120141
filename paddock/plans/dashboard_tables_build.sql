-- Row counts of the two written dashboard tables.
-- needs: results_star_join, master_table, clean_lap_times, lap_detail, race_ages, career_table
SELECT 'lap_detail' AS table_name, count(*) AS row_count FROM lap_detail
UNION ALL SELECT 'career', count(*) FROM career_table
