-- Leakage-free training rows: point-in-time features of races before the cutoff.
-- needs: master_table, asof_history
SELECT * FROM asof_history
WHERE nr_id_rank < (SELECT min(race_d_rank) FROM master_table WHERE year(race_date) >= 1998)
