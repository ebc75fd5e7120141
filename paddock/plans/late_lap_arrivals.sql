-- Per race with lap rows: rows delivered, rows delivered over 48 hours after race day
-- began, and first and last delivery.
SELECT l.raceId, max(r.date) AS race_date, count(*) AS rows,
       count(*) FILTER (WHERE l.loaded_at > CAST(r.date AS TIMESTAMP) + INTERVAL 48 HOUR) AS late_rows,
       min(l.loaded_at) AS first_loaded, max(l.loaded_at) AS last_loaded
FROM lap_times l LEFT JOIN races r ON l.raceId = r.raceId
GROUP BY l.raceId
