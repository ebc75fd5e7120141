-- Circuit race counts for circuits in the European country list, after dropping
-- Russia and recoding United Kingdom to UK.
-- needs: circuit_race_counts
SELECT * FROM circuit_race_counts
WHERE country IN (SELECT CASE WHEN country = 'United Kingdom' THEN 'UK' ELSE country END
                  FROM european_countries WHERE country <> 'Russia')
