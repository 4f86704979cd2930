-- People with a CD4 obs entered during 2011.
SELECT DISTINCT person_id FROM obs
WHERE NOT voided AND concept_id IN (5497, 730)
  AND date_created >= TIMESTAMP '2011-01-01 00:00:00' AND date_created <= TIMESTAMP '2011-12-31 00:00:00'
