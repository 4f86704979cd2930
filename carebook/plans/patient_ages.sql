-- Decimal age at 2012-07-01 and at enrollment.
WITH p AS (SELECT person_id, birthdate FROM person WHERE birthdate IS NOT NULL),
e AS {care_enrollment},
n AS (SELECT DATE '2012-07-01' AS day)
SELECT p.person_id,
       round((12 * (year(n.day) - year(p.birthdate)) + (month(n.day) - month(p.birthdate)) - CASE WHEN day(n.day) < day(p.birthdate) THEN 1 ELSE 0 END) / 12.0, 2) AS age_at_as_of,
       round((12 * (year(e.enrollment_date) - year(p.birthdate)) + (month(e.enrollment_date) - month(p.birthdate))
              - CASE WHEN day(e.enrollment_date) < day(p.birthdate) THEN 1 ELSE 0 END) / 12.0, 2) AS age_at_enrollment
FROM n CROSS JOIN p LEFT JOIN e ON e.patient_id = p.person_id
