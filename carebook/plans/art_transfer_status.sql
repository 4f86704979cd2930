-- ART members who did not begin ART at one of the facility's own sites by 2012-07-01.
SELECT c.facility_id, c.person_id,
       NOT EXISTS (SELECT 1 FROM {care_enrollment} e JOIN {_facility_sites} s ON s.location_id = e.first_arv_location_id
                   WHERE e.patient_id = c.person_id AND s.facility_id = c.facility_id
                     AND e.first_arv_date <= TIMESTAMP '2012-07-01 00:00:00') AS transfer_in
FROM {art_cohort} c
