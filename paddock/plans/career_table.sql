-- Master rows with a birth date, plus name label, race-day age, age band and flags.
-- needs: master_table, race_ages
SELECT * EXCLUDE (race_age), 
       regexp_replace(coalesce(forename, 'NA') || ' ' || coalesce(surname, 'NA'),
                      '[^\x00-\x7F]', '', 'g') AS drv_name,
       race_age,
       CASE WHEN race_age > 15 AND race_age <= 60
            THEN CAST(CAST(ceil((race_age - 15) / 5) AS INTEGER) * 5 + 11 AS VARCHAR) || '-'
                 || CAST(CAST(ceil((race_age - 15) / 5) AS INTEGER) * 5 + 15 AS VARCHAR) END AS ra_group,
       CASE WHEN positionOrder BETWEEN 1 AND 3 THEN 1 ELSE 0 END AS podium,
       CASE WHEN positionOrder = 1 THEN 1 ELSE 0 END AS win
FROM race_ages WHERE dob IS NOT NULL
