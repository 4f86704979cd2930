-- TB-related coded obs with their screening status.
SELECT * FROM (
  SELECT DISTINCT obs_id, person_id, obs_datetime, concept_id,
    CASE WHEN value_coded = 1260 THEN '3-On TB Treatment'
         WHEN concept_id = 307 AND value_coded = 1118 THEN '4-TB Screening Not Done'
         WHEN (concept_id = 7178 AND value_coded = 1115) OR (concept_id = 307 AND value_coded = 664)
           THEN '1-No Signs and symptoms'
         WHEN (concept_id = 5959 AND value_coded IN (1073, 1074, 1079)) OR (concept_id = 1069 AND value_coded = 6171)
              OR concept_id IN (307, 7178) THEN '2-TB Suspect'
         WHEN concept_id = 1270 OR (concept_id = 1268 AND value_coded <> 1107) THEN '3-On TB Treatment'
    END AS status
  FROM obs WHERE NOT voided AND value_coded IS NOT NULL)
WHERE status IS NOT NULL
