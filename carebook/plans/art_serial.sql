-- ART serials per facility and start month; transfers get 'Transfer In'.
WITH s AS {art_transfer_status}, e AS {care_enrollment}
SELECT s.facility_id, s.person_id,
       CASE WHEN s.transfer_in THEN 'Transfer In'
            ELSE CAST(row_number() OVER (PARTITION BY s.facility_id, strftime(e.first_arv_date, '%Y-%m'), s.transfer_in
                                         ORDER BY e.first_arv_date, s.person_id) AS VARCHAR) END AS serial
FROM s JOIN e ON e.patient_id = s.person_id
