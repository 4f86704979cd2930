-- Pregnancies due before 2012-07-01 per facility and year, by the mother's ART start.
WITH due AS (
  SELECT person_id, episode, arg_max(due_date, pregnancy_date) AS due_date FROM {pregnancy_episodes}
  WHERE episode > 0 AND pregnancy_date < TIMESTAMP '2012-07-01 00:00:00' GROUP BY ALL),
k AS (
  SELECT c.facility_id, year(d.due_date) AS year, e.first_arv_date AS start, d.due_date
  FROM {pre_art_cohort} c JOIN due d USING (person_id) JOIN {care_enrollment} e ON e.patient_id = c.person_id
  WHERE d.due_date < TIMESTAMP '2012-07-01 00:00:00'
    AND c.person_id NOT IN (SELECT person_id FROM person WHERE coalesce(upper(trim(gender)) = 'M', false)))
SELECT facility_id, year, count(*) AS pregnancies,
       count(*) FILTER (start <= due_date - INTERVAL 280 DAY) AS art_before,
       count(*) FILTER (start > due_date - INTERVAL 280 DAY AND start <= due_date) AS art_during,
       count(*) FILTER (start IS NULL OR start > due_date) AS no_art
FROM k GROUP BY ALL
