-- Live visits up to 2012-07-01 of HIV types at sites 1, 5, 9.
SELECT encounter_id, patient_id, encounter_type, form_id, location_id, encounter_datetime
FROM encounter WHERE NOT voided AND encounter_datetime <= TIMESTAMP '2012-07-01 00:00:00'
  AND encounter_type IN (1, 2, 3, 4, 13) AND location_id IN (1, 5, 9)
