-- Baseline WHO stage, CD4, height and weight nearest ART start; height and weight only up to 12 full years.
WITH a AS (SELECT d.patient_id, d.art_start_date AS anchor, p.birthdate
           FROM {art_start_date} d LEFT JOIN person p ON p.person_id = d.patient_id WHERE d.art_start_date IS NOT NULL),
o AS (SELECT DISTINCT obs_id, person_id, concept_id, obs_datetime, value_numeric, value_coded FROM obs WHERE NOT voided),
c AS (
  SELECT a.patient_id, CASE WHEN o.concept_id IN (5356, 1224) THEN 'who' WHEN o.concept_id IN (5497, 730) THEN 'cd4'
                            WHEN o.concept_id = 5090 THEN 'h' ELSE 'w' END AS k, o.*,
         a.birthdate, a.anchor
  FROM a JOIN o ON o.person_id = a.patient_id
  WHERE o.concept_id IN (5356, 1224, 5497, 730, 5090, 5089)
    AND o.obs_datetime >= a.anchor - INTERVAL 21 DAY AND o.obs_datetime <= a.anchor + INTERVAL 7 DAY),
r AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id, k
                               ORDER BY abs(date_diff('day', CAST(anchor AS DATE), CAST(obs_datetime AS DATE))), obs_id) AS rn
  FROM c),
w AS (
  SELECT * FROM r WHERE rn = 1 AND obs_datetime <= TIMESTAMP '2012-07-01 00:00:00'
    AND NOT (k IN ('h', 'w') AND birthdate IS NOT NULL
             AND floor((12 * (year(anchor) - year(birthdate)) + (month(anchor) - month(birthdate))
                        - CASE WHEN day(anchor) < day(birthdate) THEN 1 ELSE 0 END) / 12) > 12))
SELECT a.patient_id,
       max(CASE WHEN k = 'who' THEN value_coded END) AS who_stage_answer,
       max(CASE WHEN k = 'cd4' THEN value_numeric END) AS cd4_value,
       max(CASE WHEN k = 'cd4' THEN concept_id END) AS cd4_concept_id,
       max(CASE WHEN k = 'h' THEN value_numeric END) AS height,
       max(CASE WHEN k = 'w' THEN value_numeric END) AS weight
FROM a LEFT JOIN w ON w.patient_id = a.patient_id
GROUP BY a.patient_id
