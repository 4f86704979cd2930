-- TB treatment start times per person with the TB registration number.
WITH s AS (
  SELECT person_id, list_sort(list(DISTINCT d)) AS start_dates FROM (
    SELECT person_id, value_datetime AS d FROM obs WHERE NOT voided AND concept_id = 1113 AND value_datetime IS NOT NULL
    UNION ALL
    SELECT person_id, obs_datetime FROM obs WHERE NOT voided AND concept_id = 1268 AND value_coded = 1256)
  GROUP BY person_id),
r AS (SELECT person_id, tb_registration_no FROM {attribute_columns} WHERE tb_registration_no IS NOT NULL)
SELECT coalesce(s.person_id, r.person_id) AS person_id, coalesce(s.start_dates, []) AS start_dates, r.tb_registration_no
FROM s FULL OUTER JOIN r ON r.person_id = s.person_id
