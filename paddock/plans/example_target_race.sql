-- Example target race: the latest-ranked race with a scored starter, smallest raceId on ties.
-- needs: master_table, asof_history, asof_features
SELECT raceId FROM asof_features ORDER BY nr_id_rank DESC, raceId LIMIT 1
