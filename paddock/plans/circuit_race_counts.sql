-- Distinct races per circuit (name, lat, lng, country).
-- needs: master_table
SELECT name, lat, lng, country, count(DISTINCT raceId) AS race_count
FROM master_table GROUP BY name, lat, lng, country
