-- Pit-stop totals per race and driver after the whole feed.
-- needs: clean_pit_stops, pit_stop_summary
SELECT * FROM pit_stop_summary
