-- Per facility and patient, the clinic number under the facility's code with the highest row id.
SELECT facility_id, patient_id, identifier FROM (
  SELECT f.facility_id, i.patient_id, i.identifier,
         row_number() OVER (PARTITION BY f.facility_id, i.patient_id ORDER BY i.patient_identifier_id DESC) AS rn
  FROM patient_identifier i JOIN facility f ON substr(i.identifier, 1, 5) = f.code
  WHERE NOT i.voided AND i.identifier_type = 11)
WHERE rn = 1
