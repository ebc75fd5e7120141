-- Cumulative podium leaderboard of the ten leading nationalities.
-- needs: career_table, cumulative_leaderboard_all_dims
SELECT value, race_year, podiums, cumulative_podiums FROM cumulative_leaderboard_all_dims
WHERE dim = 'nationality'
