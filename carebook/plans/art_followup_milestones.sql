-- CD4, weight and TB status cells at 6, 12, 18 and 24 months (repeating every 24) after ART start.
WITH a AS (SELECT patient_id, art_start_date AS anchor FROM {art_start_date} WHERE art_start_date IS NOT NULL),
months AS (SELECT * FROM (VALUES (6), (12), (18), (24)) v(month)),
t AS (SELECT a.patient_id, m.month, m.month + 24 * r.k AS milestone, a.anchor + to_months(m.month + 24 * r.k) AS target
      FROM a, months m, range(0, 21) r(k)),
num AS (SELECT DISTINCT obs_id, person_id, obs_datetime, value_numeric, concept_id FROM obs
        WHERE NOT voided AND value_numeric IS NOT NULL AND concept_id IN (5497, 730, 5089)),
tb AS {tb_screening_obs},
mn AS (
  SELECT t.patient_id, t.month, t.milestone, CASE WHEN o.concept_id = 5089 THEN 'w' ELSE 'c' END AS kind,
         o.value_numeric, o.concept_id,
         row_number() OVER (PARTITION BY t.patient_id, t.month, t.milestone, CASE WHEN o.concept_id = 5089 THEN 'w' ELSE 'c' END
                            ORDER BY abs(epoch_us(o.obs_datetime) - epoch_us(t.target)), o.obs_datetime, o.obs_id) AS rn
  FROM t JOIN num o ON o.person_id = t.patient_id
  WHERE abs(epoch_us(o.obs_datetime) - epoch_us(t.target)) < 14 * 86400000000),
mt AS (
  SELECT t.patient_id, t.month, t.milestone, o.status,
         row_number() OVER (PARTITION BY t.patient_id, t.month, t.milestone
                            ORDER BY abs(epoch_us(o.obs_datetime) - epoch_us(t.target)), o.obs_datetime, o.obs_id) AS rn
  FROM t JOIN tb o ON o.person_id = t.patient_id
  WHERE abs(epoch_us(o.obs_datetime) - epoch_us(t.target)) < 14 * 86400000000),
ln AS (
  SELECT mn.patient_id, mn.month, mn.kind,
         string_agg('Mth ' || CAST(mn.milestone AS VARCHAR) || ') ' ||
                    CASE WHEN coalesce(c.is_numeric, false) THEN format('{:,.1f}', mn.value_numeric) || ' ' || coalesce(c.units, 'null')
                         ELSE '' END, chr(10) ORDER BY mn.milestone) AS cell
  FROM mn LEFT JOIN concept c ON c.concept_id = mn.concept_id WHERE mn.rn = 1
  GROUP BY mn.patient_id, mn.month, mn.kind),
lt AS (SELECT patient_id, month, string_agg('Mth ' || CAST(milestone AS VARCHAR) || ') ' || status, chr(10) ORDER BY milestone) AS cell
       FROM mt WHERE rn = 1 GROUP BY patient_id, month),
has AS (SELECT person_id, bool_or(concept_id IN (5497, 730)) AS has_c, bool_or(concept_id = 5089) AS has_w FROM num GROUP BY person_id),
has_tb AS (SELECT DISTINCT person_id FROM tb)
SELECT g.patient_id, CAST(g.month AS INTEGER) AS month,
       CASE WHEN coalesce(h.has_c, false) THEN coalesce(lc.cell, '') END AS cd4_cell,
       CASE WHEN coalesce(h.has_w, false) THEN coalesce(lw.cell, '') END AS weight_cell,
       CASE WHEN ht.person_id IS NOT NULL THEN coalesce(lt.cell, '') END AS tb_cell
FROM (SELECT a.patient_id, m.month FROM a, months m) g
LEFT JOIN has h ON h.person_id = g.patient_id
LEFT JOIN has_tb ht ON ht.person_id = g.patient_id
LEFT JOIN ln lc ON lc.patient_id = g.patient_id AND lc.month = g.month AND lc.kind = 'c'
LEFT JOIN ln lw ON lw.patient_id = g.patient_id AND lw.month = g.month AND lw.kind = 'w'
LEFT JOIN lt ON lt.patient_id = g.patient_id AND lt.month = g.month
