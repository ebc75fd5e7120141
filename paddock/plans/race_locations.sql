-- Distinct race locations with lap data in code point order.
-- needs: lap_detail
SELECT race_location, CAST(row_number() OVER (ORDER BY race_location COLLATE "C") AS INTEGER) AS position
FROM (SELECT DISTINCT race_location FROM lap_detail WHERE race_location IS NOT NULL)
