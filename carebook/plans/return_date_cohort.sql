-- People with a return visit date at site 1 in the first quarter of 2012.
SELECT DISTINCT person_id FROM obs
WHERE NOT voided AND concept_id = 5096 AND location_id = 1
  AND value_datetime >= TIMESTAMP '2012-01-01 00:00:00' AND value_datetime <= TIMESTAMP '2012-03-31 00:00:00'
