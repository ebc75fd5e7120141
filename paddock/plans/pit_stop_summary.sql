-- Per race and driver: sum of stop numbers, stop count, strict total and mean duration.
-- needs: clean_pit_stops
SELECT raceId, driverId, CAST(sum(stop) AS BIGINT) AS total_stops, count(*) AS stop_count,
       CASE WHEN count(ps_duration) = count(*) THEN sum(ps_duration) END AS total_p_duration,
       avg(ps_duration) AS avg_p_duration
FROM clean_pit_stops GROUP BY raceId, driverId
