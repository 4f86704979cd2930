-- Pre-ART serial: characters 7-11 of the member's clinic number from this facility, else 'Transfer In'.
WITH ids AS (
  SELECT f.facility_id, i.patient_id, substr(i.identifier, 7, 5) AS serial,
         row_number() OVER (PARTITION BY f.facility_id, i.patient_id ORDER BY i.patient_identifier_id DESC) AS rn
  FROM patient_identifier i JOIN facility f ON substr(i.identifier, 1, 5) = f.code
  WHERE NOT i.voided AND i.identifier_type = 11)
SELECT c.facility_id, c.person_id, coalesce(ids.serial, 'Transfer In') AS serial
FROM {pre_art_cohort} c LEFT JOIN ids ON ids.facility_id = c.facility_id AND ids.patient_id = c.person_id AND ids.rn = 1
