-- The example race's head-to-head after the whole feed.
-- needs: clean_circuits, results_star_join, master_table, clean_lap_times, lap_detail, example_race, pair_laps, head_to_head
SELECT * FROM head_to_head
