-- Running clinical state after each relevant obs up to 2012-07-01, in (time, obs id) order per person.
WITH o AS (
  SELECT DISTINCT obs_id, person_id, obs_datetime, concept_id, value_coded, value_numeric FROM obs
  WHERE NOT voided AND obs_datetime <= TIMESTAMP '2012-07-01 00:00:00'
    AND ((concept_id IN (5356, 1224) AND value_coded IS NOT NULL)
         OR (concept_id IN (5497, 730) AND value_numeric IS NOT NULL)
         OR (concept_id = 1030 AND value_coded = 703))),
k AS (
  SELECT *,
    CASE WHEN concept_id = 5356 THEN CASE value_coded WHEN 1204 THEN 1 WHEN 1205 THEN 2 WHEN 1206 THEN 3 WHEN 1207 THEN 4 END END AS a,
    CASE WHEN concept_id = 1224 THEN CASE value_coded WHEN 1220 THEN 1 WHEN 1221 THEN 2 WHEN 1222 THEN 3 WHEN 1223 THEN 4 END END AS p,
    CASE WHEN concept_id = 5497 THEN value_numeric END AS c,
    CASE WHEN concept_id = 730 THEN value_numeric END AS pc,
    CASE WHEN concept_id = 1030 THEN true END AS r
  FROM o)
SELECT person_id, obs_id, obs_datetime,
       CAST(last_value(a IGNORE NULLS) OVER w AS INTEGER) AS adult_stage,
       CAST(last_value(p IGNORE NULLS) OVER w AS INTEGER) AS peds_stage,
       last_value(c IGNORE NULLS) OVER w AS cd4_count, last_value(pc IGNORE NULLS) OVER w AS cd4_percent,
       bool_or(r) OVER w AS pcr_positive
FROM k WINDOW w AS (PARTITION BY person_id ORDER BY obs_datetime, obs_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
