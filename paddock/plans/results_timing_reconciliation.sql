-- Official results held against the current laps of the timing feed.
WITH current_laps AS (
    SELECT raceId, driverId, lap, max_by(milliseconds, loaded_at) AS ms FROM lap_times GROUP BY ALL
), sums AS (
    SELECT s.resultId, s.raceId, s.driverId, s.laps, s.milliseconds, s.fastestLapTime,
           count(*) FILTER (WHERE l.lap BETWEEN 1 AND s.laps) AS timed_laps, count(l.lap) AS all_laps,
           CAST(sum(l.ms) FILTER (WHERE l.lap BETWEEN 1 AND s.laps) AS BIGINT) AS total, min(l.ms) AS best_ms
    FROM (SELECT *, row_number() OVER () AS entry FROM results) s
    LEFT JOIN current_laps l ON l.raceId = s.raceId AND l.driverId = s.driverId
    WHERE s.raceId IN (SELECT raceId FROM lap_times)
    GROUP BY s.entry, s.resultId, s.raceId, s.driverId, s.laps, s.milliseconds, s.fastestLapTime
), timed AS (
    SELECT *, CASE WHEN laps > 0 AND laps = timed_laps THEN total END AS timed_ms,
           string_split(replace(fastestLapTime, '.', ':'), ':') AS p
    FROM sums
)
SELECT resultId, raceId, driverId, timed_laps, laps - timed_laps AS missing_laps, all_laps - timed_laps AS extra_laps,
       timed_ms, timed_ms - milliseconds AS time_gap, best_ms,
       best_ms - CASE WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-9]{2}\.[0-9]{3}')
                      THEN CAST(p[1] AS BIGINT) * 60000 + CAST(p[2] || p[3] AS BIGINT)
                      WHEN regexp_full_match(fastestLapTime, '[0-9]+:[0-9]{2}:[0-9]{2}\.[0-9]{3}')
                      THEN CAST(p[1] AS BIGINT) * 3600000 + CAST(p[2] AS BIGINT) * 60000 + CAST(p[3] || p[4] AS BIGINT)
                 END AS best_gap
FROM timed
