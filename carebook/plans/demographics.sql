-- Display name, birthdate, sex and chosen address per person.
WITH n AS (
  SELECT person_id, given_name, middle_name, family_name,
         row_number() OVER (PARTITION BY person_id ORDER BY preferred DESC, person_name_id DESC) AS rn
  FROM person_name WHERE NOT voided),
a AS (
  SELECT person_id, person_address_id,
         row_number() OVER (PARTITION BY person_id ORDER BY preferred DESC, person_address_id DESC) AS rn
  FROM person_address WHERE NOT voided)
SELECT p.person_id,
       CASE WHEN n.person_id IS NOT NULL THEN
         array_to_string(list_filter([n.given_name, n.middle_name, n.family_name], lambda x: x IS NOT NULL AND x <> ''), ' ')
       END AS name,
       p.birthdate, p.gender, a.person_address_id
FROM person p LEFT JOIN n ON n.person_id = p.person_id AND n.rn = 1
LEFT JOIN a ON a.person_id = p.person_id AND a.rn = 1
