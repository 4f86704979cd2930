-- People with obs entered at site 1 during 2010.
SELECT DISTINCT person_id FROM obs
WHERE NOT voided AND location_id = 1
  AND date_created >= TIMESTAMP '2010-01-01 00:00:00' AND date_created <= TIMESTAMP '2010-12-31 00:00:00'
