-- One due date per episode seen before 2012-07-01, by episode, later repeats removed.
WITH p AS {pregnancy_episodes},
e AS (
  SELECT person_id, episode, arg_max(due_date, pregnancy_date) AS due_date FROM p
  WHERE episode > 0 AND pregnancy_date < TIMESTAMP '2012-07-01 00:00:00'
  GROUP BY person_id, episode),
firsts AS (
  SELECT person_id, episode, due_date,
         row_number() OVER (PARTITION BY person_id, due_date ORDER BY episode) AS k FROM e)
SELECT person_id, list(due_date ORDER BY episode) AS due_dates FROM firsts WHERE k = 1 GROUP BY person_id
