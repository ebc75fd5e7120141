-- Entrants of every location and date with lap data, in finishing order per race.
-- needs: lap_detail
SELECT race_location, race_date, raceId, driverId, dp_name,
       CAST(row_number() OVER (PARTITION BY race_location, race_date, raceId
                               ORDER BY fp NULLS LAST, dp_name COLLATE "C", driverId) AS INTEGER) AS position
FROM (SELECT race_location, race_date, raceId, driverId, dp_name, min(f_position) AS fp
      FROM lap_detail GROUP BY ALL)
