-- Cleaned drivers: names as stored and the birth date parsed from d/M/yyyy.
SELECT driverId, forename, surname,
       CASE WHEN regexp_full_match(dob, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(dob, '%d/%m/%Y') AS DATE) END AS dob,
       nationality
FROM drivers
