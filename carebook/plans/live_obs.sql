-- Obs live at every level, with the encounter's type, form, time and site.
SELECT DISTINCT o.obs_id, o.person_id, o.encounter_id, o.obs_group_id, o.concept_id, o.obs_datetime, o.location_id,
       o.value_coded, o.value_numeric, o.value_datetime, o.date_created, e.encounter_type, e.form_id,
       e.encounter_datetime, e.location_id AS encounter_location_id
FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
WHERE NOT o.voided
  AND o.person_id IN (SELECT person_id FROM person WHERE NOT voided)
  AND o.person_id IN (SELECT patient_id FROM patient WHERE NOT voided)
