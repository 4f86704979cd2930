-- First HIV clinic visit per live patient, with site and age in days / 365.25.
SELECT patient_id, encounter_id AS first_hiv_encounter_id, encounter_datetime AS first_hiv_encounter_date,
       location_id AS first_hiv_encounter_location_id,
       date_diff('day', birthdate, CAST(encounter_datetime AS DATE)) / 365.25 AS first_hiv_encounter_age
FROM (SELECT e.*, p.birthdate,
             row_number() OVER (PARTITION BY e.patient_id ORDER BY e.encounter_datetime, e.encounter_id) AS rn
      FROM encounter e JOIN person p ON p.person_id = e.patient_id AND NOT p.voided
      WHERE NOT e.voided AND e.encounter_type IN (1, 2, 3, 4, 13)
        AND e.patient_id IN (SELECT patient_id FROM patient WHERE NOT voided))
WHERE rn = 1
