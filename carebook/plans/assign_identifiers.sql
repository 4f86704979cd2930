-- Next serials for patients lacking a clinic number, in enrollment order.
WITH m AS {patients_missing_identifier}, l AS {latest_serial_per_facility}, e AS {care_enrollment},
n AS (
  SELECT m.facility_id, m.patient_id,
         l.latest_serial + row_number() OVER (PARTITION BY m.facility_id ORDER BY e.enrollment_date, m.patient_id) AS serial,
         l.code
  FROM m JOIN l ON l.facility_id = m.facility_id JOIN e ON e.patient_id = m.patient_id)
SELECT facility_id, patient_id, serial, code || '-' || lpad(CAST(serial AS VARCHAR), CAST(greatest(5, length(CAST(serial AS VARCHAR))) AS INTEGER), '0') AS identifier
FROM n
