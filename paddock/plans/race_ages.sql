-- Master rows with the race-day age: whole years plus the elapsed share of the
-- current anniversary year (29 February anniversaries fall on 1 March).
-- needs: master_table
WITH spans AS (
    SELECT *, year(race_date) - year(dob) AS span FROM master_table
), anniv AS (
    SELECT *,
           CASE WHEN make_date(year(dob) + span, month(dob), CASE WHEN month(dob) = 2 AND day(dob) = 29
                     AND NOT (((year(dob) + span) % 4 = 0 AND (year(dob) + span) % 100 <> 0) OR (year(dob) + span) % 400 = 0)
                     THEN 28 ELSE day(dob) END)
                     + CASE WHEN month(dob) = 2 AND day(dob) = 29
                     AND NOT (((year(dob) + span) % 4 = 0 AND (year(dob) + span) % 100 <> 0) OR (year(dob) + span) % 400 = 0)
                     THEN 1 ELSE 0 END > race_date
                THEN span - 1 ELSE span END AS whole
    FROM spans
), bounds AS (
    SELECT *,
           CASE WHEN month(dob) = 2 AND day(dob) = 29
                 AND NOT (((year(dob) + whole) % 4 = 0 AND (year(dob) + whole) % 100 <> 0) OR (year(dob) + whole) % 400 = 0)
                THEN make_date(year(dob) + whole, 3, 1)
                ELSE make_date(year(dob) + whole, month(dob), day(dob)) END AS last_anniv,
           CASE WHEN month(dob) = 2 AND day(dob) = 29
                 AND NOT (((year(dob) + whole + 1) % 4 = 0 AND (year(dob) + whole + 1) % 100 <> 0) OR (year(dob) + whole + 1) % 400 = 0)
                THEN make_date(year(dob) + whole + 1, 3, 1)
                ELSE make_date(year(dob) + whole + 1, month(dob), day(dob)) END AS next_anniv
    FROM anniv
)
SELECT * EXCLUDE (span, whole, last_anniv, next_anniv),
       whole + datediff('day', last_anniv, race_date) / datediff('day', last_anniv, next_anniv) AS race_age
FROM bounds
