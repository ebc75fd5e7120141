-- All lap rows of the example location and date.
-- needs: lap_detail, example_race
SELECT * FROM lap_detail
WHERE race_location = (SELECT race_location FROM example_race)
  AND race_date = (SELECT race_date FROM example_race)
