-- ART register members with ART start, serial and register position.
SELECT o.facility_id, o.person_id, d.art_start_date, s.serial, o.row_no
FROM {order_art_register} o
JOIN {art_serial} s ON s.facility_id = o.facility_id AND s.person_id = o.person_id
LEFT JOIN {art_start_date} d ON d.patient_id = o.person_id
