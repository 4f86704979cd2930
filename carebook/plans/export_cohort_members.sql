-- Pre-ART cohort of every site taken as its own facility, as of 2012-07-01.
WITH enr AS {care_enrollment},
sites AS (SELECT location_id AS facility_id, location_id FROM care_location),
moved AS (
  SELECT s.facility_id, a.person_id, a.date_created
  FROM person_attribute a JOIN sites s ON a.value = CAST(s.location_id AS VARCHAR)
  WHERE a.person_attribute_type_id = 7 AND (NOT a.voided OR coalesce(starts_with(a.void_reason, 'New value: '), false))
    AND EXISTS (SELECT 1 FROM encounter e WHERE NOT e.voided AND e.patient_id = a.person_id AND e.location_id = s.location_id))
SELECT s.facility_id AS location_id, e.patient_id AS person_id
FROM enr e JOIN sites s ON s.location_id = e.enrollment_location_id
WHERE e.enrollment_date <= TIMESTAMP '2012-07-01 00:00:00'
UNION
SELECT m.facility_id, m.person_id FROM moved m JOIN enr e ON e.patient_id = m.person_id
WHERE m.date_created <= TIMESTAMP '2012-07-01 00:00:00' AND e.enrollment_date <= TIMESTAMP '2012-07-01 00:00:00'
