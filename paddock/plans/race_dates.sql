-- Distinct race dates at the example location, newest first.
-- needs: lap_detail, example_race
SELECT race_date, CAST(row_number() OVER (ORDER BY race_date DESC) AS INTEGER) AS position
FROM (SELECT DISTINCT race_date FROM lap_detail
      WHERE race_location = (SELECT race_location FROM example_race) AND race_date IS NOT NULL)
