-- CD4 obs nearest ART start (-21 to +7 days, by calendar days, then lowest obs id), blank when after 2012-07-01.
WITH a AS (SELECT patient_id, art_start_date AS anchor FROM {art_start_date} WHERE art_start_date IS NOT NULL),
c AS (
  SELECT a.patient_id, o.obs_id, o.concept_id, o.obs_datetime, o.value_numeric, o.value_coded,
         row_number() OVER (PARTITION BY a.patient_id
                            ORDER BY abs(date_diff('day', CAST(a.anchor AS DATE), CAST(o.obs_datetime AS DATE))), o.obs_id) AS rn
  FROM a JOIN obs o ON o.person_id = a.patient_id
  WHERE NOT o.voided AND o.concept_id IN (5497, 730)
    AND o.obs_datetime >= a.anchor - INTERVAL 21 DAY AND o.obs_datetime <= a.anchor + INTERVAL 7 DAY)
SELECT a.patient_id,
       CASE WHEN c.obs_datetime <= TIMESTAMP '2012-07-01 00:00:00' THEN c.obs_id END AS obs_id,
       CASE WHEN c.obs_datetime <= TIMESTAMP '2012-07-01 00:00:00' THEN c.concept_id END AS concept_id,
       CASE WHEN c.obs_datetime <= TIMESTAMP '2012-07-01 00:00:00' THEN c.obs_datetime END AS obs_datetime,
       CASE WHEN c.obs_datetime <= TIMESTAMP '2012-07-01 00:00:00' THEN c.value_numeric END AS value_numeric,
       CASE WHEN c.obs_datetime <= TIMESTAMP '2012-07-01 00:00:00' THEN c.value_coded END AS value_coded
FROM a LEFT JOIN c ON c.patient_id = a.patient_id AND c.rn = 1
