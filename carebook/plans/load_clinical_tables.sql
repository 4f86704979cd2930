-- Rows read per clinical table, repeats included.
SELECT 'person' AS table_name, count(*) AS row_count FROM person
UNION ALL SELECT 'patient', count(*) FROM patient
UNION ALL SELECT 'encounter', count(*) FROM encounter
UNION ALL SELECT 'obs', count(*) FROM obs
UNION ALL SELECT 'person_attribute', count(*) FROM person_attribute
UNION ALL SELECT 'patient_identifier', count(*) FROM patient_identifier
UNION ALL SELECT 'person_name', count(*) FROM person_name
UNION ALL SELECT 'person_address', count(*) FROM person_address
UNION ALL SELECT 'concept', count(*) FROM concept
UNION ALL SELECT 'care_location', count(*) FROM care_location
UNION ALL SELECT 'facility', count(*) FROM facility
UNION ALL SELECT 'user_facility', count(*) FROM user_facility
