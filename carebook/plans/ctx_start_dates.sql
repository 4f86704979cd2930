-- Sorted distinct cotrimoxazole start times per person.
SELECT person_id, list_sort(list(DISTINCT obs_datetime)) AS start_dates
FROM obs WHERE NOT voided AND concept_id = 1263 AND value_coded = 916
GROUP BY person_id
