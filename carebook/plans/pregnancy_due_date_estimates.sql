-- Delivery-date estimates per person and visit day; a later rule overrides an earlier one, then the newest obs.
WITH o AS (
  SELECT o.*, CAST(CAST(e.encounter_datetime AS DATE) AS TIMESTAMP) AS pregnancy_date,
         o.person_id IN (SELECT person_id FROM person WHERE NOT voided)
           AND o.person_id IN (SELECT patient_id FROM patient WHERE NOT voided) AS live_person
  FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
  WHERE NOT o.voided),
r AS (
  SELECT person_id, pregnancy_date, obs_datetime, obs_id, 'fh' AS col, 0 AS rule,
         obs_datetime + to_days(CAST(round(280 - 7 * value_numeric) AS INTEGER)) AS est
  FROM o WHERE concept_id = 1855
  UNION ALL
  SELECT person_id, pregnancy_date, obs_datetime, obs_id, 'wkmn', 0,
         obs_datetime + to_days(CAST(round(280 - 30 * value_numeric) AS INTEGER))
  FROM o WHERE concept_id = 5992 AND value_numeric <= 9
  UNION ALL
  SELECT person_id, pregnancy_date, obs_datetime, obs_id, 'wkmn', 1,
         obs_datetime + to_days(CAST(round(280 - 7 * value_numeric) AS INTEGER))
  FROM o WHERE concept_id = 5992 AND value_numeric > 9
  UNION ALL
  SELECT person_id, pregnancy_date, obs_datetime, obs_id, 'wkmn', 2,
         obs_datetime + to_days(CAST(round(280 - 7 * value_numeric) AS INTEGER))
  FROM o WHERE concept_id = 1279
  UNION ALL
  SELECT person_id, pregnancy_date, obs_datetime, obs_id, 'lmp', 0, value_datetime + INTERVAL 287 DAY
  FROM o WHERE live_person AND concept_id = 1836 AND value_datetime IS NOT NULL
  UNION ALL
  SELECT person_id, pregnancy_date, obs_datetime, obs_id, 'edc', 0, value_datetime
  FROM o WHERE live_person AND concept_id IN (1854, 5596) AND value_datetime IS NOT NULL),
best AS (
  SELECT person_id, pregnancy_date, col, est FROM (
    SELECT *, row_number() OVER (PARTITION BY person_id, pregnancy_date, col
                                 ORDER BY rule DESC, obs_datetime DESC, obs_id DESC) AS rn FROM r)
  WHERE rn = 1)
SELECT person_id, pregnancy_date,
       max(CASE WHEN col = 'fh' THEN est END) AS edd_fh, max(CASE WHEN col = 'wkmn' THEN est END) AS edd_wkmn,
       max(CASE WHEN col = 'lmp' THEN est END) AS edd_lmp, max(CASE WHEN col = 'edc' THEN est END) AS edd_edc
FROM best GROUP BY person_id, pregnancy_date
