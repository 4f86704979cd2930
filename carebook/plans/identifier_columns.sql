-- One identifier of each register type per patient: preferred first, then lowest row id.
WITH r AS (
  SELECT patient_id, identifier_type, identifier,
         row_number() OVER (PARTITION BY patient_id, identifier_type ORDER BY preferred DESC, patient_identifier_id) AS rn
  FROM patient_identifier WHERE NOT voided AND identifier_type IN (11, 8, 3))
SELECT p.patient_id,
       max(CASE WHEN r.identifier_type = 11 THEN r.identifier END) AS ccc_number,
       max(CASE WHEN r.identifier_type = 8 THEN r.identifier END) AS universal_id,
       max(CASE WHEN r.identifier_type = 3 THEN r.identifier END) AS medical_record_number
FROM patient p LEFT JOIN r ON r.patient_id = p.patient_id AND r.rn = 1
GROUP BY p.patient_id
