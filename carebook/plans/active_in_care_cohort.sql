-- Active-in-care cohort per facility as of 2012-07-01.
SELECT DISTINCT s.facility_id, e.patient_id AS person_id
FROM {care_enrollment} e JOIN {_facility_sites} s ON s.location_id = e.enrollment_location_id
WHERE e.enrollment_date <= TIMESTAMP '2012-07-01 00:00:00' AND e.transferred_in_date IS NULL
  AND (e.last_discontinue_date IS NULL OR e.last_hiv_encounter_date > e.last_discontinue_date)
