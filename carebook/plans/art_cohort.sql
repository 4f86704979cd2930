-- ART cohort per facility as of 2012-07-01: began ART at its sites, or moved to it after starting.
WITH enr AS {care_enrollment},
sites AS {_facility_sites},
moved AS (
  SELECT s.facility_id, a.person_id, a.date_created
  FROM person_attribute a JOIN sites s ON a.value = CAST(s.location_id AS VARCHAR)
  WHERE a.person_attribute_type_id = 7 AND (NOT a.voided OR coalesce(starts_with(a.void_reason, 'New value: '), false))
    AND EXISTS (SELECT 1 FROM encounter e JOIN sites s2 ON s2.location_id = e.location_id
                WHERE NOT e.voided AND e.patient_id = a.person_id AND s2.facility_id = s.facility_id)
)
SELECT s.facility_id, e.patient_id AS person_id
FROM enr e JOIN sites s ON s.location_id = e.first_arv_location_id
WHERE e.first_arv_date <= TIMESTAMP '2012-07-01 00:00:00' AND e.enrollment_date IS NOT NULL
UNION
SELECT m.facility_id, m.person_id
FROM moved m JOIN enr e ON e.patient_id = m.person_id
WHERE e.first_arv_date <= TIMESTAMP '2012-07-01 00:00:00'
  AND m.date_created >= e.first_arv_date AND m.date_created <= TIMESTAMP '2012-07-01 00:00:00'
