-- Per person, newest first: skip one row, drop double entries among the rest, keep three.
WITH s AS {select_obs},
p AS (SELECT DISTINCT obs_group_id AS obs_id FROM obs WHERE obs_group_id IS NOT NULL),
pos AS (SELECT s.*, row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime DESC, obs_id DESC) AS pos FROM s),
rest AS (SELECT * FROM pos WHERE pos > 1),
w AS (
  SELECT r.*, r.obs_id IN (SELECT obs_id FROM p) AS parent,
         lag(CAST(obs_datetime AS DATE)) OVER o AS pd, lag(concept_id) OVER o AS pc, lag(value_coded) OVER o AS pv,
         lag(value_numeric) OVER o AS pn, lag(1) OVER o AS has_prev
  FROM rest r WINDOW o AS (PARTITION BY person_id ORDER BY obs_datetime DESC, obs_id DESC)),
kept AS (
  SELECT * FROM w
  WHERE parent OR has_prev IS NULL OR NOT (pd IS NOT DISTINCT FROM CAST(obs_datetime AS DATE)
        AND pc IS NOT DISTINCT FROM concept_id AND pv IS NOT DISTINCT FROM value_coded AND pn IS NOT DISTINCT FROM value_numeric)),
ranked AS (SELECT person_id, obs_id, obs_datetime,
                  row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime DESC, obs_id DESC) AS rank FROM kept)
SELECT person_id, CAST(rank AS INTEGER) AS rank, obs_id, obs_datetime FROM ranked WHERE rank <= 3
