-- ARV ingredient flags per encounter over fully live observations.
WITH live_obs AS (
  SELECT DISTINCT o.obs_id, o.value_coded, e.encounter_id, e.patient_id, e.location_id, e.encounter_datetime
  FROM obs o
  JOIN encounter e ON e.encounter_id = o.encounter_id AND NOT e.voided
  WHERE NOT o.voided
    AND o.concept_id IN (966, 1088, 1250, 1895, 2154)
    AND o.value_coded IN (625, 628, 630, 631, 633, 635, 749, 791, 792, 794, 795, 796, 797, 802, 814, 817, 1400, 5424, 5811, 6156, 6157, 6158, 6159, 6160, 6180, 6467, 6679, 6964, 6965)
    AND o.person_id IN (SELECT person_id FROM person WHERE NOT voided)
    AND o.person_id IN (SELECT patient_id FROM patient WHERE NOT voided)
),
per_encounter AS (
  SELECT encounter_id, any_value(patient_id) AS patient_id, any_value(location_id) AS location_id,
         any_value(encounter_datetime) AS encounter_date,
         max(CASE WHEN value_coded IN (792, 817, 6467, 6964) THEN 1 ELSE 0 END) AS triple,
  max(CASE WHEN value_coded IN (814, 817, 6679) THEN 1 ELSE 0 END)::INTEGER AS abacavir,
  max(CASE WHEN value_coded IN (6159, 6160) THEN 1 ELSE 0 END)::INTEGER AS atazanavir,
  max(CASE WHEN value_coded IN (6157) THEN 1 ELSE 0 END)::INTEGER AS darunavir,
  max(CASE WHEN value_coded IN (796) THEN 1 ELSE 0 END)::INTEGER AS didanosine,
  max(CASE WHEN value_coded IN (633, 6964) THEN 1 ELSE 0 END)::INTEGER AS efavirenz,
  max(CASE WHEN value_coded IN (791, 6180) THEN 1 ELSE 0 END)::INTEGER AS emtricitabine,
  max(CASE WHEN value_coded IN (6158) THEN 1 ELSE 0 END)::INTEGER AS etravirine,
  max(CASE WHEN value_coded IN (749) THEN 1 ELSE 0 END)::INTEGER AS indinavir,
  max(CASE WHEN value_coded IN (628, 630, 792, 817, 1400, 6467, 6679, 6964, 6965) THEN 1 ELSE 0 END)::INTEGER AS lamivudine,
  max(CASE WHEN value_coded IN (794) THEN 1 ELSE 0 END)::INTEGER AS lopinavir,
  max(CASE WHEN value_coded IN (635) THEN 1 ELSE 0 END)::INTEGER AS nelfinavir,
  max(CASE WHEN value_coded IN (631, 792, 6467) THEN 1 ELSE 0 END)::INTEGER AS nevirapine,
  max(CASE WHEN value_coded IN (6156) THEN 1 ELSE 0 END)::INTEGER AS raltegravir,
  max(CASE WHEN value_coded IN (794, 795, 6160) THEN 1 ELSE 0 END)::INTEGER AS ritonavir,
  max(CASE WHEN value_coded IN (625, 792, 6965) THEN 1 ELSE 0 END)::INTEGER AS stavudine,
  max(CASE WHEN value_coded IN (802, 1400, 6180, 6964) THEN 1 ELSE 0 END)::INTEGER AS tenofovir,
  max(CASE WHEN value_coded IN (630, 797, 817, 6467) THEN 1 ELSE 0 END)::INTEGER AS zidovudine,
  max(CASE WHEN value_coded IN (5811) THEN 1 ELSE 0 END)::INTEGER AS unknown,
  max(CASE WHEN value_coded IN (5424) THEN 1 ELSE 0 END)::INTEGER AS other
  FROM live_obs GROUP BY encounter_id
)
SELECT encounter_id, patient_id, location_id, encounter_date,
       CASE WHEN abacavir + atazanavir + darunavir + didanosine + efavirenz + emtricitabine + etravirine + indinavir + lamivudine + lopinavir + nelfinavir + nevirapine + raltegravir + ritonavir + stavudine + tenofovir + zidovudine + unknown + other >= 3 OR triple = 1 THEN 1 ELSE 0 END AS on_art,
       abacavir, atazanavir, darunavir, didanosine, efavirenz, emtricitabine, etravirine, indinavir, lamivudine, lopinavir, nelfinavir, nevirapine, raltegravir, ritonavir, stavudine, tenofovir, zidovudine, unknown, other
FROM per_encounter
