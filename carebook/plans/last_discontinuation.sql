-- Latest discontinuation record per person, with its coded reason as text.
SELECT person_id, obs_datetime AS last_discontinue_date, CAST(value_coded AS VARCHAR) AS last_discontinue_reason
FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime DESC, obs_id DESC) AS rn
      FROM obs WHERE NOT voided AND ((concept_id = 1946 AND value_coded = 1065) OR (concept_id = 1596 AND value_coded = 1946)))
WHERE rn = 1
