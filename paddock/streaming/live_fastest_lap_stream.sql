-- Each race's fastest current lap(s) after the whole feed.
-- needs: lap_feed_upsert
SELECT raceId, driverId, lap, milliseconds
FROM (SELECT *, min(milliseconds) OVER (PARTITION BY raceId) AS best FROM lap_feed_upsert)
WHERE milliseconds = best
