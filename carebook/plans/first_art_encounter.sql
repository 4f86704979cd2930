-- First encounter per patient whose current regimen amounts to ART.
SELECT patient_id, encounter_date AS first_arv_date, location_id AS first_arv_location_id
FROM (SELECT a.*, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS rn
      FROM {arv_current} a WHERE on_art = 1)
WHERE rn = 1
