-- Return date given at the most recent visit-type obs up to 2012-07-01.
SELECT person_id, value_datetime AS return_date
FROM (SELECT o.*, row_number() OVER (PARTITION BY o.person_id ORDER BY o.obs_datetime DESC, o.obs_id DESC) AS rn
      FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
      WHERE NOT o.voided AND o.concept_id IN (1502, 5096) AND o.obs_datetime <= TIMESTAMP '2012-07-01 00:00:00'
        AND e.encounter_type IN (1, 2, 3, 4, 13, 14, 15, 17, 18, 19, 20, 21, 22, 23, 26))
WHERE rn = 1
