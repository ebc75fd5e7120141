-- Head-to-head of the example race's two drivers, in seconds rounded half to even.
-- needs: lap_detail, example_race, pair_laps
SELECT lap,
       round_even(t1, -1) / 1000.0 AS d1_time, round_even(t2, -1) / 1000.0 AS d2_time,
       round_even(t2 - t1, -1) / 1000.0 AS lap_diff,
       round_even(s1, -1) / 1000.0 AS d1_total, round_even(s2, -1) / 1000.0 AS d2_total,
       round_even(s2 - s1, -1) / 1000.0 AS total_diff
FROM pair_laps
