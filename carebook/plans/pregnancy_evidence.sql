-- Pregnancy evidence flags per person and visit day.
WITH o AS (
  SELECT o.*, e.form_id, CAST(CAST(e.encounter_datetime AS DATE) AS TIMESTAMP) AS pregnancy_date,
         o.person_id IN (SELECT person_id FROM person WHERE NOT voided)
           AND o.person_id IN (SELECT patient_id FROM patient WHERE NOT voided) AS live_person
  FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
  WHERE NOT o.voided),
f AS (
  SELECT person_id, pregnancy_date,
    max(CASE WHEN live_person AND concept_id = 5272 AND value_coded = 1065 AND form_id <> 245 THEN 1 ELSE 0 END) AS pregstatus,
    max(CASE WHEN live_person AND concept_id IN (6042, 1790) AND value_coded IN (44, 46, 47) THEN 1 ELSE 0 END) AS probpreg,
    max(CASE WHEN live_person AND ((concept_id = 45 AND value_coded = 703) OR (concept_id = 1856 AND value_coded <> 1175))
             THEN 1 ELSE 0 END) AS testpreg,
    max(CASE WHEN live_person AND concept_id IN (1834, 1835) AND value_coded = 1831 THEN 1 ELSE 0 END) AS reasnvispreg,
    max(CASE WHEN live_person AND concept_id = 2055 AND value_coded = 1065 THEN 1 ELSE 0 END) AS ancpreg,
    max(CASE WHEN live_person AND ((concept_id = 1181 AND value_coded = 1148) OR (concept_id = 1251 AND value_coded = 1776)
                                   OR (concept_id = 1992 AND value_coded NOT IN (1066, 67))) THEN 1 ELSE 0 END) AS arvpreg,
    0 AS dangerpreg,
    max(CASE WHEN concept_id = 1855 THEN 1 ELSE 0 END) AS fundpreg,
    max(CASE WHEN concept_id IN (5992, 1279) THEN 1 ELSE 0 END) AS durpreg,
    max(CASE WHEN live_person AND concept_id IN (1854, 5596) AND value_datetime IS NOT NULL THEN 1 ELSE 0 END) AS eddpreg
  FROM o GROUP BY person_id, pregnancy_date)
SELECT * FROM f
WHERE greatest(pregstatus, probpreg, testpreg, reasnvispreg, ancpreg, arvpreg, fundpreg, durpreg, eddpreg) = 1
