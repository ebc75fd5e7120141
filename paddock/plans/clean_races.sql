-- Cleaned races: race attributes prefixed with race_, link dropped.
SELECT raceId, year AS race_year, round AS race_round, circuitId, name AS race_name,
       date AS race_date, time AS race_time
FROM races
