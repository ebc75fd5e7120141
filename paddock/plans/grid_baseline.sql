-- Share of podium finishers who started in the top three, per race from the cutoff,
-- and how races spread over those shares.
-- needs: master_table
WITH per_race AS (
    SELECT raceId, count(*) FILTER (WHERE grid <= 3) / 3.0 AS grid_acc
    FROM master_table
    WHERE race_d_rank >= (SELECT min(race_d_rank) FROM master_table WHERE year(race_date) >= 1998)
      AND position <= 3
    GROUP BY raceId
)
SELECT CAST(grid_acc AS DOUBLE) AS grid_acc, count(*) AS races, count(*) / sum(count(*)) OVER () AS share
FROM per_race GROUP BY grid_acc
