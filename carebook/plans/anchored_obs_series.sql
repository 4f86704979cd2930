-- Weight obs of each patient on ART at any date, numbered by time, with the ART start as anchor.
WITH a AS (SELECT patient_id, art_start_date FROM {art_start_date} WHERE art_start_date IS NOT NULL),
o AS (SELECT DISTINCT obs_id, person_id, obs_datetime, value_numeric FROM obs WHERE NOT voided AND concept_id = 5089)
SELECT a.patient_id, a.art_start_date AS anchor_date, o.obs_id, o.obs_datetime, o.value_numeric,
       row_number() OVER (PARTITION BY a.patient_id ORDER BY o.obs_datetime, o.obs_id) AS seq
FROM a JOIN o ON o.person_id = a.patient_id
