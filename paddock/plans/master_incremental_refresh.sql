-- The refreshed master snapshot equals a full rebuild.
-- needs: master_table
SELECT * FROM master_table
