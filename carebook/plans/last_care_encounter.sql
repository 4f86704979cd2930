-- Latest HIV-care visit per patient.
SELECT patient_id, encounter_datetime AS last_hiv_encounter_date, location_id AS last_hiv_encounter_location_id
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) AS rn
      FROM encounter WHERE NOT voided AND encounter_type IN (1, 2, 3, 4, 10, 11, 12, 13, 17, 18, 19, 20, 21, 22, 23,
                                                            25, 26, 44, 46, 47, 48, 67))
WHERE rn = 1
