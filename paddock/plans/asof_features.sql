-- Point-in-time features for target races ranked from the first 1998 date to the last.
-- needs: master_table, asof_history
SELECT * FROM asof_history
WHERE nr_id_rank >= (SELECT min(race_d_rank) FROM master_table WHERE year(race_date) >= 1998)
  AND nr_id_rank <= (SELECT max(race_d_rank) FROM master_table)
