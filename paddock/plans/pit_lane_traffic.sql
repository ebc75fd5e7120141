-- Cars in the pit lane between any two successive moments at which a stop begins or ends, counted directly.
WITH latest AS (
    SELECT raceId, driverId, stop, arg_max(time, loaded_at) AS time, arg_max(milliseconds, loaded_at) AS ms
    FROM pit_stops GROUP BY ALL
), stops AS (
    SELECT raceId, driverId, epoch_ms(time::time) AS b, epoch_ms(time::time) + ms AS e FROM latest
    WHERE ms >= 1 AND regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
), moments AS (
    SELECT raceId, b AS moment FROM stops UNION SELECT raceId, e FROM stops
), spans AS (
    SELECT raceId, moment, lead(moment) OVER (PARTITION BY raceId ORDER BY moment) AS until FROM moments
), inside AS (
    SELECT raceId, moment, until - moment AS lasts, count(DISTINCT driverId) AS cars
    FROM spans JOIN stops USING (raceId) WHERE b <= moment AND e > moment GROUP BY ALL
)
SELECT raceId, (SELECT count(*) FROM stops s WHERE s.raceId = i.raceId) AS stops, max(cars) AS peak_cars,
       arg_max(moment, cars * 1000000000000 - moment) AS peak_from, coalesce(sum(lasts) FILTER (WHERE cars >= 2), 0)::bigint AS shared_ms
FROM inside i GROUP BY raceId
