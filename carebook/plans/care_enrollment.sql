-- Care enrollment per live, non-test patient with an HIV visit.
-- The ARV-per-encounter query is pulled in below as a subquery.
WITH
lp AS (
  SELECT person_id, birthdate FROM person
  WHERE NOT voided AND person_id IN (SELECT patient_id FROM patient WHERE NOT voided)
),
tests AS (
  SELECT person_id FROM person_attribute
  WHERE person_attribute_type_id = 28 AND NOT voided AND lower(rtrim(value)) = 'true'
),
hiv_enc AS (
  SELECT e.*, row_number() OVER (PARTITION BY e.patient_id ORDER BY e.encounter_datetime, e.encounter_id) AS rn
  FROM encounter e JOIN lp ON lp.person_id = e.patient_id
  WHERE NOT e.voided AND e.encounter_type IN (1, 2, 3, 4, 13)
),
fhe AS (
  SELECT h.patient_id, h.encounter_id AS first_hiv_encounter_id, h.encounter_datetime AS first_hiv_encounter_date,
         h.location_id AS first_hiv_encounter_location_id,
         date_diff('day', lp.birthdate, CAST(h.encounter_datetime AS DATE)) / 365.25 AS first_hiv_encounter_age,
         lp.birthdate
  FROM hiv_enc h JOIN lp ON lp.person_id = h.patient_id
  WHERE h.rn = 1 AND h.patient_id NOT IN (SELECT person_id FROM tests)
),
o AS (SELECT DISTINCT * FROM obs WHERE NOT voided),
pos AS (
  SELECT * FROM o
  WHERE (concept_id IN (1040, 1030, 1042) AND value_coded = 703) OR (concept_id = 6042 AND value_coded = 1169)
),
fpos AS (
  SELECT person_id, obs_datetime AS first_positive_obs_date, location_id AS first_positive_obs_location_id
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime, obs_id) AS rn FROM pos)
  WHERE rn = 1
),
lpos AS (SELECT person_id, max(obs_datetime) AS last_positive_obs_date FROM pos GROUP BY person_id),
lneg AS (
  SELECT person_id, max(obs_datetime) AS last_negative_obs_date FROM o
  WHERE concept_id IN (1040, 1030, 1042) AND value_coded = 664 GROUP BY person_id
),
who AS (
  SELECT person_id,
         CASE value_coded WHEN 1204 THEN 'A1' WHEN 1205 THEN 'A2' WHEN 1206 THEN 'A3' WHEN 1207 THEN 'A4'
                          WHEN 1220 THEN 'P1' WHEN 1221 THEN 'P2' WHEN 1222 THEN 'P3' WHEN 1223 THEN 'P4' END
           AS last_who_stage,
         obs_datetime AS last_who_stage_date
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime DESC, obs_id DESC) AS rn
        FROM o WHERE concept_id IN (1224, 5356))
  WHERE rn = 1
),
disc AS (
  SELECT person_id, obs_datetime AS last_discontinue_date, CAST(value_coded AS VARCHAR) AS last_discontinue_reason
  FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime DESC, obs_id DESC) AS rn
        FROM o WHERE (concept_id = 1946 AND value_coded = 1065) OR (concept_id = 1596 AND value_coded = 1946))
  WHERE rn = 1
),
fart AS (
  SELECT patient_id, encounter_date AS first_arv_date, location_id AS first_arv_location_id
  FROM (SELECT a.*, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS rn
        FROM ({arv_current}) a WHERE on_art = 1)
  WHERE rn = 1
),
tin AS (
  SELECT f.patient_id, min(o.obs_datetime) AS transferred_in_date
  FROM fhe f JOIN o ON o.encounter_id = f.first_hiv_encounter_id
  WHERE o.concept_id = 7015 AND o.value_coded = 1287
  GROUP BY f.patient_id
),
lce AS (
  SELECT patient_id, encounter_datetime AS last_hiv_encounter_date, location_id AS last_hiv_encounter_location_id
  FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) AS rn
        FROM encounter
        WHERE NOT voided AND encounter_type IN (1, 2, 3, 4, 10, 11, 12, 13, 17, 18, 19, 20, 21, 22, 23, 25, 26,
                                                44, 46, 47, 48, 67))
  WHERE rn = 1
),
peds AS (SELECT DISTINCT patient_id FROM encounter WHERE NOT voided AND encounter_type IN (3, 4)),
j AS (
  SELECT f.*, fpos.first_positive_obs_date, fpos.first_positive_obs_location_id, lpos.last_positive_obs_date,
         lneg.last_negative_obs_date, who.last_who_stage, who.last_who_stage_date, fart.first_arv_date,
         fart.first_arv_location_id, tin.transferred_in_date, lce.last_hiv_encounter_date,
         lce.last_hiv_encounter_location_id, disc.last_discontinue_date, disc.last_discontinue_reason,
         CASE
           WHEN f.first_hiv_encounter_age >= 2 THEN 1
           WHEN f.patient_id NOT IN (SELECT patient_id FROM peds) THEN 2
           WHEN fart.first_arv_date IS NOT NULL AND who.last_who_stage_date IS NOT NULL
                AND (fpos.first_positive_obs_date IS NULL OR fpos.first_positive_obs_date > fart.first_arv_date) THEN 3
           WHEN fpos.first_positive_obs_date IS NOT NULL THEN 4
         END AS rule
  FROM fhe f
  LEFT JOIN fpos ON fpos.person_id = f.patient_id
  LEFT JOIN lpos ON lpos.person_id = f.patient_id
  LEFT JOIN lneg ON lneg.person_id = f.patient_id
  LEFT JOIN who ON who.person_id = f.patient_id
  LEFT JOIN disc ON disc.person_id = f.patient_id
  LEFT JOIN fart ON fart.patient_id = f.patient_id
  LEFT JOIN tin ON tin.patient_id = f.patient_id
  LEFT JOIN lce ON lce.patient_id = f.patient_id
)
SELECT patient_id, first_hiv_encounter_id, first_hiv_encounter_date, first_hiv_encounter_location_id,
       first_hiv_encounter_age, first_positive_obs_date, first_positive_obs_location_id, last_positive_obs_date,
       last_negative_obs_date, last_who_stage, last_who_stage_date, first_arv_date, first_arv_location_id,
       transferred_in_date, last_hiv_encounter_date, last_hiv_encounter_location_id, last_discontinue_date,
       last_discontinue_reason,
       CASE rule WHEN 1 THEN first_hiv_encounter_date WHEN 2 THEN first_hiv_encounter_date
                 WHEN 3 THEN first_arv_date WHEN 4 THEN first_positive_obs_date END AS enrollment_date,
       CASE rule WHEN 1 THEN first_hiv_encounter_location_id WHEN 2 THEN first_hiv_encounter_location_id
                 WHEN 3 THEN first_arv_location_id WHEN 4 THEN first_positive_obs_location_id END
         AS enrollment_location_id,
       CASE rule WHEN 1 THEN first_hiv_encounter_age WHEN 2 THEN first_hiv_encounter_age
                 WHEN 3 THEN date_diff('day', birthdate, CAST(first_arv_date AS DATE)) / 365.25
                 WHEN 4 THEN date_diff('day', birthdate, CAST(first_positive_obs_date AS DATE)) / 365.25 END
         AS enrollment_age,
       CASE rule WHEN 1 THEN 'FIRST ENCOUNTER OVER TWO' WHEN 2 THEN 'ONLY ADULT ENCOUNTERS' WHEN 3 THEN 'ARVS'
                 WHEN 4 THEN 'POSITIVE OBSERVATION' END AS enrollment_reason
FROM j
