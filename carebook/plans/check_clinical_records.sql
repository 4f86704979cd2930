-- Live records that contradict the calendar or another record, one row per record and problem.
WITH e AS (SELECT e.*, p.birthdate, p.dead, p.death_date FROM encounter e LEFT JOIN person p ON p.person_id = e.patient_id WHERE NOT e.voided),
o AS (SELECT DISTINCT o.obs_id, o.person_id, o.obs_datetime, o.date_created, p.birthdate, v.voided AS void, v.patient_id
      FROM obs o LEFT JOIN person p USING (person_id) LEFT JOIN encounter v USING (encounter_id) WHERE NOT o.voided),
i AS (SELECT *, lower(trim(identifier)) AS number FROM patient_identifier WHERE NOT voided AND identifier_type = 11)
SELECT 'encounter' AS table_name, encounter_id AS record_id, patient_id AS person_id, 'before_birth' AS problem
FROM e WHERE CAST(encounter_datetime AS DATE) < birthdate
UNION ALL SELECT 'encounter', encounter_id, patient_id, 'after_death' FROM e
WHERE dead AND encounter_type <> 31 AND CAST(encounter_datetime AS DATE) > CAST(death_date AS DATE)
UNION ALL SELECT 'encounter', encounter_id, patient_id, 'after_entry' FROM e WHERE CAST(encounter_datetime AS DATE) > CAST(date_created AS DATE)
UNION ALL SELECT 'obs', obs_id, person_id, 'before_birth' FROM o WHERE CAST(obs_datetime AS DATE) < birthdate
UNION ALL SELECT 'obs', obs_id, person_id, 'after_entry' FROM o WHERE CAST(obs_datetime AS DATE) > CAST(date_created AS DATE)
UNION ALL SELECT 'obs', obs_id, person_id, 'voided_visit' FROM o WHERE void
UNION ALL SELECT 'obs', obs_id, person_id, 'other_patient' FROM o WHERE patient_id <> person_id
UNION ALL SELECT 'person', person_id, person_id, 'pregnant_man' FROM person
WHERE NOT voided AND upper(trim(gender)) = 'M' AND person_id IN (SELECT person_id FROM {pregnancy_evidence})
UNION ALL SELECT 'patient_identifier', patient_identifier_id, patient_id, 'shared_number' FROM i
WHERE EXISTS (SELECT 1 FROM i j WHERE j.number = i.number AND j.patient_id <> i.patient_id)
