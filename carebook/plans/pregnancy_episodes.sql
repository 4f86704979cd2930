-- The pregnancy table with episode numbers, by a recursive walk over each person's dated rows.
WITH RECURSIVE ev AS {pregnancy_evidence},
dd AS {pregnancy_due_date},
rws AS (
  SELECT coalesce(ev.person_id, dd.person_id) AS person_id, coalesce(ev.pregnancy_date, dd.pregnancy_date) AS pregnancy_date,
         dd.due_date, dd.due_date_source, coalesce(dd.due_date_invalid, 0) AS due_date_invalid,
         coalesce(ev.pregstatus, 0) AS pregstatus, coalesce(ev.probpreg, 0) AS probpreg,
         coalesce(ev.testpreg, 0) AS testpreg, coalesce(ev.reasnvispreg, 0) AS reasnvispreg,
         coalesce(ev.ancpreg, 0) AS ancpreg, coalesce(ev.arvpreg, 0) AS arvpreg, coalesce(ev.dangerpreg, 0) AS dangerpreg,
         coalesce(ev.fundpreg, 0) AS fundpreg, coalesce(ev.durpreg, 0) AS durpreg, coalesce(ev.eddpreg, 0) AS eddpreg
  FROM ev FULL OUTER JOIN dd ON dd.person_id = ev.person_id AND dd.pregnancy_date = ev.pregnancy_date),
walk AS (
  SELECT person_id, pregnancy_date, due_date,
         row_number() OVER (PARTITION BY person_id ORDER BY pregnancy_date) AS rn
  FROM rws
  WHERE due_date IS NOT NULL
    AND person_id IN (SELECT person_id FROM rws WHERE due_date IS NOT NULL AND due_date_invalid = 0)),
rec AS (
  SELECT person_id, rn, pregnancy_date, 1 AS episode, pregnancy_date + INTERVAL 280 DAY AS lim
  FROM walk WHERE rn = 1
  UNION ALL
  SELECT w.person_id, w.rn, w.pregnancy_date,
         CASE WHEN w.due_date > r.lim THEN r.episode + 1 ELSE r.episode END,
         CASE WHEN w.due_date > r.lim THEN w.pregnancy_date + INTERVAL 280 DAY ELSE r.lim END
  FROM rec r JOIN walk w ON w.person_id = r.person_id AND w.rn = r.rn + 1)
SELECT x.person_id, x.pregnancy_date, x.due_date, x.due_date_source, x.due_date_invalid,
       coalesce(rec.episode, 0) AS episode, x.pregstatus, x.probpreg, x.testpreg, x.reasnvispreg, x.ancpreg,
       x.arvpreg, x.dangerpreg, x.fundpreg, x.durpreg, x.eddpreg
FROM rws x LEFT JOIN rec ON rec.person_id = x.person_id AND rec.pregnancy_date = x.pregnancy_date
