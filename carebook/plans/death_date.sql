-- Earliest evidence of death per person.
SELECT person_id, min(d) AS death_date FROM (
  SELECT person_id, obs_datetime AS d FROM obs
  WHERE NOT voided AND (concept_id IN (1570, 1734, 1573) OR (concept_id = 6206 AND value_coded = 159)
                        OR (concept_id = 1733 AND value_coded = 159) OR (concept_id = 1596 AND value_coded = 1593))
  UNION ALL
  SELECT patient_id, encounter_datetime FROM encounter
  WHERE NOT voided AND encounter_type = 31 AND encounter_datetime <= TIMESTAMP '2012-07-01 00:00:00'
  UNION ALL
  SELECT person_id, death_date FROM person WHERE dead AND death_date <= TIMESTAMP '2012-07-01 00:00:00'
) GROUP BY person_id
