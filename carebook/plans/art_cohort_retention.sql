-- State of each ART start cohort 6, 12, 18 and 24 months later, as known at each review.
WITH m AS (
  SELECT s.facility_id, s.person_id, date_trunc('month', e.first_arv_date) AS start
  FROM {art_transfer_status} s JOIN {care_enrollment} e ON e.patient_id = s.person_id WHERE NOT s.transfer_in),
r AS (
  SELECT * FROM (SELECT m.*, month, CAST(start + to_months(CAST(month + 1 AS INTEGER)) AS TIMESTAMP) AS review
                 FROM (SELECT *, unnest([6, 12, 18, 24]) AS month FROM m) m)
  WHERE review <= TIMESTAMP '2012-07-01 00:00:00'),
o AS (SELECT * FROM obs WHERE NOT voided),
v AS (SELECT * FROM encounter WHERE NOT voided),
visits AS (
  SELECT r.person_id, r.review, max(v.encounter_datetime) AS last_visit
  FROM r JOIN v ON v.patient_id = r.person_id AND v.encounter_datetime <= r.review
  WHERE v.encounter_type IN (1, 2, 3, 4, 13, 14, 15, 17, 18, 19, 20, 21, 22, 23, 26) OR v.form_id IN (248, 249)
  GROUP BY ALL),
transfers AS (
  SELECT r.person_id, r.review, max(o.obs_datetime) AS transfer
  FROM r JOIN o ON o.person_id = r.person_id AND o.obs_datetime <= r.review
  WHERE o.concept_id = 1285 AND o.value_coded = 1287 GROUP BY ALL),
dates AS (
  SELECT r.person_id, r.review, true AS has_date, max(o.value_datetime) AS return_date
  FROM r JOIN o ON o.person_id = r.person_id AND o.obs_datetime <= r.review
  WHERE o.concept_id IN (1502, 5096) GROUP BY r.person_id, r.review),
deaths AS (
  SELECT DISTINCT r.person_id, r.review, true AS dead FROM r JOIN (
    SELECT person_id, obs_datetime AS d FROM o
    WHERE concept_id IN (1570, 1734, 1573) OR (concept_id IN (6206, 1733) AND value_coded = 159)
       OR (concept_id = 1596 AND value_coded = 1593)
    UNION ALL SELECT patient_id, encounter_datetime FROM v WHERE encounter_type = 31
    UNION ALL SELECT person_id, death_date FROM person WHERE dead) x ON x.person_id = r.person_id AND x.d <= r.review),
k AS (
  SELECT r.*, CASE
    WHEN dead THEN 'dead'
    WHEN transfer IS NOT NULL AND (last_visit IS NULL OR transfer > last_visit) THEN 'out'
    WHEN CASE WHEN has_date THEN return_date ELSE last_visit + INTERVAL 21 DAY END < review - INTERVAL 93 DAY THEN 'lost'
    ELSE 'care' END AS state
  FROM r LEFT JOIN visits USING (person_id, review) LEFT JOIN transfers USING (person_id, review)
  LEFT JOIN dates USING (person_id, review) LEFT JOIN deaths USING (person_id, review))
SELECT facility_id, strftime(start, '%Y-%m') AS cohort_month, month, count(*) AS started,
       count(*) FILTER (state = 'care') AS in_care, count(*) FILTER (state = 'dead') AS dead,
       count(*) FILTER (state = 'out') AS transferred_out, count(*) FILTER (state = 'lost') AS lost
FROM k GROUP BY ALL
