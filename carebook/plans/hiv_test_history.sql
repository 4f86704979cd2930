-- First positive HIV test (date, site), last positive and last negative per person.
WITH o AS (SELECT DISTINCT * FROM obs WHERE NOT voided),
t AS (
  SELECT *, (concept_id IN (1040, 1030, 1042) AND value_coded = 703) OR (concept_id = 6042 AND value_coded = 1169) AS pos,
         concept_id IN (1040, 1030, 1042) AND value_coded = 664 AS neg
  FROM o
),
f AS (SELECT person_id, obs_datetime, location_id FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime, obs_id) AS rn FROM t WHERE pos)
      WHERE rn = 1)
SELECT g.person_id, f.obs_datetime AS first_positive_obs_date, f.location_id AS first_positive_obs_location_id,
       g.last_positive_obs_date, g.last_negative_obs_date
FROM (SELECT person_id, max(CASE WHEN pos THEN obs_datetime END) AS last_positive_obs_date,
             max(CASE WHEN neg THEN obs_datetime END) AS last_negative_obs_date
      FROM t WHERE pos OR neg GROUP BY person_id) g
LEFT JOIN f ON f.person_id = g.person_id
