-- Every current lap with race and driver attributes and display labels.
-- needs: master_table, clean_lap_times
WITH tuples AS (
    SELECT DISTINCT raceId, driverId, forename, surname, race_date, location, country, name, grid,
           position AS f_position
    FROM master_table
), joined AS (
    SELECT l.raceId, l.driverId, l.lap, l.position, l.l_time, t.forename, t.surname, t.race_date,
           t.location, t.country, t.name, t.grid, t.f_position,
           coalesce(t.location, 'NA') || ', ' || coalesce(t.country, 'NA') AS race_location,
           regexp_replace(coalesce(t.forename, 'NA') || ' ' || coalesce(t.surname, 'NA'),
                          '[^\x00-\x7F]', '', 'g') AS drv_name
    FROM clean_lap_times l
    LEFT JOIN tuples t ON l.raceId = t.raceId AND l.driverId = t.driverId
)
SELECT *, coalesce(CAST(f_position AS VARCHAR), 'NA') || ':' || drv_name AS dp_name FROM joined
