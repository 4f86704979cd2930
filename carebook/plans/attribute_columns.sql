-- Current entry point, phone and TB registration number per person (latest live value).
WITH r AS (
  SELECT person_id, person_attribute_type_id AS t, value,
         row_number() OVER (PARTITION BY person_id, person_attribute_type_id
                            ORDER BY date_created DESC, person_attribute_id DESC) AS rn
  FROM person_attribute WHERE NOT voided AND person_attribute_type_id IN (8, 10, 17))
SELECT p.person_id,
       max(CASE WHEN r.t = 8 THEN r.value END) AS entry_point,
       max(CASE WHEN r.t = 10 THEN r.value END) AS phone,
       max(CASE WHEN r.t = 17 THEN r.value END) AS tb_registration_no
FROM person p LEFT JOIN r ON r.person_id = p.person_id AND r.rn = 1
GROUP BY p.person_id
