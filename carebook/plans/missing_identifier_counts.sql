-- Patients still lacking a clinic number, per facility.
SELECT f.facility_id, (SELECT count(*) FROM {patients_missing_identifier} m WHERE m.facility_id = f.facility_id) AS missing_count
FROM facility f
