-- The written master snapshot equals the master table.
-- needs: master_table
SELECT * FROM master_table
