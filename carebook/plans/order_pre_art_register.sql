-- Pre-ART register row order per facility.
WITH s AS {transfer_status}, sr AS {pre_art_serial}, e AS {care_enrollment}
SELECT s.facility_id, s.person_id,
       CAST(row_number() OVER (PARTITION BY s.facility_id
                               ORDER BY s.transfer_in ASC NULLS LAST, e.enrollment_date ASC NULLS LAST,
                                        sr.serial ASC NULLS LAST, s.person_id) AS INTEGER) AS row_no
FROM s JOIN sr ON sr.facility_id = s.facility_id AND sr.person_id = s.person_id
LEFT JOIN e ON e.patient_id = s.person_id
