-- Entrants of the example location and date, in finishing order per race.
-- needs: lap_detail, example_race
SELECT raceId, driverId, dp_name,
       CAST(row_number() OVER (PARTITION BY raceId ORDER BY fp NULLS LAST, dp_name COLLATE "C", driverId) AS INTEGER) AS position
FROM (SELECT raceId, driverId, dp_name, min(f_position) AS fp FROM lap_detail
      WHERE race_location = (SELECT race_location FROM example_race)
        AND race_date = (SELECT race_date FROM example_race)
      GROUP BY raceId, driverId, dp_name)
