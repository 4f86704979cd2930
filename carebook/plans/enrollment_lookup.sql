-- Enrollment date and site of each pre-ART cohort member.
SELECT c.facility_id, c.person_id, e.enrollment_date, e.enrollment_location_id
FROM {pre_art_cohort} c LEFT JOIN {care_enrollment} e ON e.patient_id = c.person_id
