-- Latest HIV clinic visit up to 2012-07-01 at a known site, with the site's name.
SELECT patient_id, encounter_datetime, location_name
FROM (SELECT e.patient_id, e.encounter_datetime, l.name AS location_name,
             row_number() OVER (PARTITION BY e.patient_id ORDER BY e.encounter_datetime DESC, e.encounter_id DESC) AS rn
      FROM encounter e JOIN care_location l ON l.location_id = e.location_id
      WHERE NOT e.voided AND e.encounter_type IN (1, 2, 3, 4, 13)
        AND e.encounter_datetime <= TIMESTAMP '2012-07-01 00:00:00')
WHERE rn = 1
