-- Live obs up to 2012-07-01 of concepts 5089, 5497, 730 at sites 1, 2, 3.
SELECT DISTINCT obs_id, person_id, encounter_id, concept_id, obs_datetime, location_id, value_coded, value_numeric,
       value_datetime
FROM obs WHERE NOT voided AND obs_datetime <= TIMESTAMP '2012-07-01 00:00:00'
  AND concept_id IN (5089, 5497, 730) AND location_id IN (1, 2, 3)
