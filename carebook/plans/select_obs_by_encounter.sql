-- Weight and height obs up to 2012-07-01 whose encounter is an HIV visit type (its voiding not tested).
SELECT DISTINCT o.obs_id, o.person_id, o.encounter_id, o.concept_id, o.obs_datetime, o.value_numeric
FROM obs o WHERE NOT o.voided AND o.obs_datetime <= TIMESTAMP '2012-07-01 00:00:00' AND o.concept_id IN (5089, 5090)
  AND o.encounter_id IN (SELECT encounter_id FROM encounter WHERE encounter_type IN (1, 2, 3, 4))
