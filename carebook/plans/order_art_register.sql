-- ART register row order per facility.
WITH s AS {art_transfer_status}, sr AS {art_serial}, d AS {art_start_date}
SELECT s.facility_id, s.person_id,
       CAST(row_number() OVER (PARTITION BY s.facility_id
                               ORDER BY strftime(d.art_start_date, '%Y-%m') ASC NULLS LAST, s.transfer_in DESC NULLS LAST,
                                        d.art_start_date ASC NULLS LAST, sr.serial ASC NULLS LAST, s.person_id) AS INTEGER) AS row_no
FROM s JOIN sr ON sr.facility_id = s.facility_id AND sr.person_id = s.person_id
LEFT JOIN d ON d.patient_id = s.person_id
