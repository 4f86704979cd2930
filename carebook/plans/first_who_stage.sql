-- First WHO stage obs per person, blank when it is after 2012-07-01.
SELECT person_id,
       CASE WHEN obs_datetime <= TIMESTAMP '2012-07-01 00:00:00' THEN value_coded END AS value_coded,
       CASE WHEN obs_datetime <= TIMESTAMP '2012-07-01 00:00:00' THEN obs_datetime END AS obs_datetime
FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime, obs_id) AS rn
      FROM obs WHERE NOT voided AND concept_id IN (1224, 5356))
WHERE rn = 1
