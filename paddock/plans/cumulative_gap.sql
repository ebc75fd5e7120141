-- Unrounded running gap of the example race's two drivers.
-- needs: lap_detail, example_race, pair_laps
SELECT lap, (s2 - s1) / 1000.0 AS gap FROM pair_laps
