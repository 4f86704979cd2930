-- Sorted distinct isoniazid record times per person.
SELECT person_id, list_sort(list(DISTINCT obs_datetime)) AS start_dates
FROM obs WHERE NOT voided AND value_coded = 656 AND concept_id IN (1270, 1193, 1110, 1637, 1111, 6903, 1264, 1113)
GROUP BY person_id
