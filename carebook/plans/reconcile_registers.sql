-- Facilities' registers against the site of each person's last HIV clinic visit, as of 2012-07-01.
WITH sites AS {_facility_sites},
listed AS (SELECT facility_id, person_id FROM {pre_art_cohort} UNION SELECT facility_id, person_id FROM {art_cohort}),
visit AS (
  SELECT patient_id AS person_id, encounter_datetime, location_id FROM encounter
  WHERE NOT voided AND encounter_type IN (1, 2, 3, 4, 13) AND location_id IS NOT NULL
    AND encounter_datetime <= TIMESTAMP '2012-07-01 00:00:00' AND patient_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_datetime DESC, encounter_id DESC) = 1),
found AS (
  SELECT l.facility_id, l.person_id, 'left' AS finding FROM listed l JOIN visit v USING (person_id)
  WHERE NOT EXISTS (SELECT 1 FROM sites s WHERE s.facility_id = l.facility_id AND s.location_id = v.location_id)
  UNION ALL
  SELECT s.facility_id, v.person_id, 'unlisted' FROM visit v JOIN sites s USING (location_id)
  WHERE v.person_id IN (SELECT patient_id FROM {care_enrollment} WHERE enrollment_date <= TIMESTAMP '2012-07-01 00:00:00')
    AND NOT EXISTS (SELECT 1 FROM listed l WHERE l.facility_id = s.facility_id AND l.person_id = v.person_id))
SELECT f.facility_id, f.person_id, f.finding, v.encounter_datetime AS last_visit_date, v.location_id AS last_visit_location_id,
       EXISTS (SELECT 1 FROM obs o WHERE o.person_id = f.person_id AND NOT o.voided AND o.concept_id = 1285 AND o.value_coded = 1287
               AND o.obs_datetime <= TIMESTAMP '2012-07-01 00:00:00') AS transfer_recorded,
       (SELECT count(*) FROM listed l WHERE l.person_id = f.person_id AND l.facility_id <> f.facility_id) AS other_facilities
FROM found f JOIN visit v USING (person_id)
