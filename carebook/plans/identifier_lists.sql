-- All live identifiers of types 11, 8, 3 per patient, one per line by row id.
SELECT p.patient_id,
       coalesce((SELECT string_agg(identifier, chr(10) ORDER BY patient_identifier_id) FROM patient_identifier i
                 WHERE i.patient_id = p.patient_id AND NOT i.voided AND i.identifier_type IN (11, 8, 3)), '') AS cell
FROM patient p
