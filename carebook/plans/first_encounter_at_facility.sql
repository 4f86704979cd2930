-- First visit of any type at each facility's sites up to 2012-07-01.
SELECT facility_id, person_id, encounter_datetime, location_id
FROM (SELECT s.facility_id, e.patient_id AS person_id, e.encounter_datetime, e.location_id,
             row_number() OVER (PARTITION BY s.facility_id, e.patient_id ORDER BY e.encounter_datetime, e.encounter_id) AS rn
      FROM encounter e JOIN {_facility_sites} s ON s.location_id = e.location_id
      WHERE NOT e.voided AND e.encounter_datetime <= TIMESTAMP '2012-07-01 00:00:00')
WHERE rn = 1
