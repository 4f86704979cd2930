-- Double entries removed: newest first per person, an obs equal to the one before it on day, question and
-- values is dropped unless it is a group parent (a dropped row equals the kept row before it).
WITH s AS {select_obs},
p AS (SELECT DISTINCT obs_group_id AS obs_id FROM obs WHERE obs_group_id IS NOT NULL),
w AS (
  SELECT s.obs_id, s.person_id, s.obs_id IN (SELECT obs_id FROM p) AS parent,
         lag(CAST(s.obs_datetime AS DATE)) OVER o AS pd, lag(s.concept_id) OVER o AS pc,
         lag(s.value_coded) OVER o AS pv, lag(s.value_numeric) OVER o AS pn,
         lag(1) OVER o AS has_prev, CAST(s.obs_datetime AS DATE) AS d, s.concept_id, s.value_coded, s.value_numeric
  FROM s WINDOW o AS (PARTITION BY s.person_id ORDER BY s.obs_datetime DESC, s.obs_id DESC))
SELECT obs_id, person_id FROM w
WHERE parent OR has_prev IS NULL OR NOT (pd IS NOT DISTINCT FROM d AND pc IS NOT DISTINCT FROM concept_id
                                         AND pv IS NOT DISTINCT FROM value_coded AND pn IS NOT DISTINCT FROM value_numeric)
