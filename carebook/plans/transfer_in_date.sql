-- Transfer-in date, only when noted at the patient's first HIV visit.
SELECT f.patient_id, min(o.obs_datetime) AS transferred_in_date
FROM {first_hiv_encounter} f
JOIN obs o ON o.encounter_id = f.first_hiv_encounter_id
WHERE NOT o.voided AND o.concept_id = 7015 AND o.value_coded = 1287
GROUP BY f.patient_id
