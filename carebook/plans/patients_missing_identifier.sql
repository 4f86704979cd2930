-- Patients enrolled at a facility's sites, not transferred in, holding no live clinic number.
SELECT DISTINCT s.facility_id, e.patient_id, p.uuid
FROM {care_enrollment} e JOIN {_facility_sites} s ON s.location_id = e.enrollment_location_id
LEFT JOIN person p ON p.person_id = e.patient_id
WHERE e.enrollment_date IS NOT NULL AND e.transferred_in_date IS NULL
  AND e.patient_id NOT IN (SELECT patient_id FROM patient_identifier WHERE identifier_type = 11 AND NOT voided)
