-- Per race and driver with current laps: running order after the first and last lap,
-- best position, laps led, and positions gained from the grid.
WITH laps AS (
    SELECT raceId, driverId, lap, arg_max(position, loaded_at) AS position
    FROM lap_times GROUP BY raceId, driverId, lap
), moves AS (
    SELECT raceId, driverId, count(*) AS laps, arg_min(position, lap) AS start_position,
           arg_max(position, lap) AS final_position, min(position) AS best_position,
           count(*) FILTER (WHERE position = 1) AS laps_led
    FROM laps GROUP BY raceId, driverId
), grids AS (
    SELECT raceId, driverId, max(grid) AS grid FROM results GROUP BY raceId, driverId
)
SELECT m.raceId, m.driverId, g.grid, start_position, final_position, best_position, laps_led, laps,
       CASE WHEN g.grid > 0 THEN g.grid - final_position END AS positions_gained
FROM moves m LEFT JOIN grids g ON m.raceId = g.raceId AND m.driverId = g.driverId
