-- Facilities' monthly summaries from 2001-01 to 2013-06; every register and outcome is worked out anew at each month's end.
WITH enr AS MATERIALIZED {care_enrollment},
sites AS {_facility_sites},
ends AS (SELECT unnest(generate_series(TIMESTAMP '2001-01-01', TIMESTAMP '2013-07-01', INTERVAL 1 MONTH)) AS e),
moved AS MATERIALIZED (
  SELECT s.facility_id, a.person_id, a.date_created
  FROM person_attribute a JOIN sites s ON a.value = CAST(s.location_id AS VARCHAR)
  WHERE a.person_attribute_type_id = 7 AND (NOT a.voided OR coalesce(starts_with(a.void_reason, 'New value: '), false))
    AND EXISTS (SELECT 1 FROM encounter v JOIN sites s2 ON s2.location_id = v.location_id
                WHERE NOT v.voided AND v.patient_id = a.person_id AND s2.facility_id = s.facility_id)),
member AS MATERIALIZED (
  SELECT 'pre' AS register, e, facility_id, patient_id AS person_id
  FROM enr JOIN sites ON location_id = enrollment_location_id JOIN ends ON enrollment_date <= e
  UNION SELECT 'pre', e, facility_id, person_id
  FROM moved JOIN enr ON patient_id = person_id JOIN ends ON date_created <= e AND enrollment_date <= e
  UNION SELECT 'art', e, facility_id, patient_id
  FROM enr JOIN sites ON location_id = first_arv_location_id JOIN ends ON first_arv_date <= e WHERE enrollment_date IS NOT NULL
  UNION SELECT 'art', e, facility_id, person_id
  FROM moved JOIN enr ON patient_id = person_id JOIN ends ON date_created <= e AND first_arv_date <= date_created),
r AS MATERIALIZED (SELECT DISTINCT person_id, e FROM member),
o AS (SELECT * FROM obs WHERE NOT voided AND concept_id IN (1285, 1502, 5096, 1570, 1734, 1573, 6206, 1733, 1596)),
v AS (SELECT * FROM encounter WHERE NOT voided),
visits AS (
  SELECT r.person_id, r.e, max(encounter_datetime) FILTER (encounter_type <> 31 OR form_id IN (248, 249)) AS last_visit, bool_or(encounter_type = 31) AS dead
  FROM r JOIN v ON v.patient_id = r.person_id AND encounter_datetime <= r.e
  WHERE encounter_type IN (1, 2, 3, 4, 13, 14, 15, 17, 18, 19, 20, 21, 22, 23, 26, 31) OR form_id IN (248, 249) GROUP BY ALL),
notes AS (
  SELECT r.person_id, r.e, max(obs_datetime) FILTER (concept_id = 1285 AND value_coded = 1287) AS transfer,
         max(value_datetime) FILTER (concept_id IN (1502, 5096)) AS return_date, bool_or(concept_id IN (1502, 5096)) AS has_date,
         bool_or(concept_id IN (1570, 1734, 1573) OR (concept_id IN (6206, 1733) AND coalesce(value_coded, 0) = 159)
                 OR (concept_id = 1596 AND coalesce(value_coded, 0) = 1593)) AS dead
  FROM r JOIN o ON o.person_id = r.person_id AND o.obs_datetime <= r.e GROUP BY r.person_id, r.e),
care AS (
  SELECT r.person_id, r.e, NOT (
    coalesce(visits.dead, false) OR coalesce(notes.dead, false) OR coalesce(p.dead AND p.death_date <= r.e, false)
    OR (transfer IS NOT NULL AND (last_visit IS NULL OR transfer > last_visit))
    OR coalesce(CASE WHEN has_date THEN return_date ELSE last_visit + INTERVAL 21 DAY END < r.e - INTERVAL 93 DAY, false)) AS in_care,
    CASE upper(trim(gender)) WHEN 'F' THEN 'F' WHEN 'M' THEN 'M' ELSE 'U' END AS sex,
    12 * (year(r.e) - year(birthdate)) + month(r.e) - month(birthdate) - CASE WHEN day(birthdate) > 1 THEN 1 ELSE 0 END AS months
  FROM r LEFT JOIN visits USING (person_id, e) LEFT JOIN notes USING (person_id, e) LEFT JOIN person p USING (person_id)),
k AS (
  SELECT m.*, c.in_care, c.sex, CASE WHEN months < 18 THEN 'UNDER_EIGHTEEN_MONTHS' WHEN months < 60 THEN 'EIGHTEEN_MONTHS_TO_FIVE_YEARS'
           WHEN months < 144 THEN 'FIVE_YEARS_TO_TWELVE_YEARS' WHEN months IS NOT NULL THEN 'ABOVE_TWELVE_YEARS' ELSE 'UNKNOWN' END AS age_group,
         q.person_id IS NULL AS new
  FROM member m JOIN care c USING (person_id, e)
  LEFT JOIN member q ON q.register = m.register AND q.facility_id = m.facility_id AND q.person_id = m.person_id AND q.e = m.e - INTERVAL 1 MONTH
  WHERE m.e > TIMESTAMP '2001-01-01')
SELECT facility_id, strftime(e - INTERVAL 1 DAY, '%Y-%m') AS month, sex, age_group,
       count(*) FILTER (new AND register = 'pre') AS newly_enrolled, count(*) FILTER (new AND register = 'art') AS newly_on_art,
       count(*) FILTER (in_care AND register = 'pre') AS in_care, count(*) FILTER (in_care AND register = 'art') AS on_art
FROM k GROUP BY ALL HAVING count(*) FILTER (new OR in_care) > 0
