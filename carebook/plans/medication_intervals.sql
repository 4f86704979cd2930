-- Start/stop intervals per person and drug up to 2012-07-01.
WITH o AS (SELECT * FROM obs WHERE NOT voided),
ev AS (
  SELECT person_id, 'CTX' AS drug, obs_datetime AS t, 'start' AS kind FROM o
  WHERE (concept_id = 1263 AND value_coded IS NOT NULL) OR (concept_id IN (1193, 1109) AND value_coded = 916)
  UNION ALL SELECT person_id, 'CTX', obs_datetime, 'stop' FROM o
  WHERE (concept_id IN (1262, 1925) AND value_coded IS NOT NULL) OR (concept_id = 1261 AND value_coded = 1260)
  UNION ALL SELECT person_id, 'FLUCONAZOLE', obs_datetime, 'start' FROM o
  WHERE (concept_id = 1277 AND value_coded = 1256) OR (concept_id = 1278 AND value_coded = 747)
  UNION ALL SELECT person_id, 'FLUCONAZOLE', obs_datetime, 'stop' FROM o WHERE concept_id = 1277 AND value_coded = 1260
  UNION ALL SELECT person_id, 'TB', value_datetime, 'start' FROM o WHERE concept_id = 1113 AND value_datetime IS NOT NULL
  UNION ALL SELECT person_id, 'TB', value_datetime, 'stop' FROM o WHERE concept_id = 2041 AND value_datetime IS NOT NULL),
single AS (
  SELECT person_id, drug, t, bool_or(kind = 'start') AS is_start FROM ev
  WHERE t <= TIMESTAMP '2012-07-01 00:00:00'
  GROUP BY person_id, drug, t HAVING bool_or(kind = 'start') <> bool_or(kind = 'stop')),
w AS (
  SELECT *, lag(is_start) OVER o AS prev_start, lead(t) OVER o IS NULL AS is_last,
         min(CASE WHEN NOT is_start THEN t END) OVER (PARTITION BY person_id, drug ORDER BY t
                                                     ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_stop
  FROM single WINDOW o AS (PARTITION BY person_id, drug ORDER BY t)),
iv AS (
  SELECT person_id, drug, t AS start_time, next_stop AS stop_time FROM w WHERE is_start AND NOT coalesce(prev_start, false)
  UNION ALL
  SELECT person_id, drug, NULL, t FROM w WHERE NOT is_start AND is_last AND NOT coalesce(prev_start, false))
SELECT person_id, drug, CAST(row_number() OVER (PARTITION BY person_id, drug ORDER BY start_time NULLS LAST) AS INTEGER)
         AS interval_no, start_time, stop_time
FROM iv
