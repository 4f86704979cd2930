-- Age band at 2012-07-01 per person.
WITH m AS (
  SELECT person_id,
         12 * (2012 - year(birthdate)) + (7 - month(birthdate)) - CASE WHEN 1 < day(birthdate) THEN 1 ELSE 0 END AS months
  FROM person)
SELECT person_id,
       CASE WHEN months < 18 THEN 'UNDER_EIGHTEEN_MONTHS' WHEN months < 60 THEN 'EIGHTEEN_MONTHS_TO_FIVE_YEARS'
            WHEN months < 144 THEN 'FIVE_YEARS_TO_TWELVE_YEARS' WHEN months IS NOT NULL THEN 'ABOVE_TWELVE_YEARS' END
         AS age_group
FROM m
