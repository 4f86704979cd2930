-- TB screening status nearest each milestone 6 + 24k months after ART start (k = 0..20), strictly within 14 days.
WITH a AS (SELECT patient_id, art_start_date AS anchor FROM {art_start_date} WHERE art_start_date IS NOT NULL),
t AS (SELECT a.patient_id, 6 + 24 * k AS milestone, a.anchor + to_months(6 + 24 * k) AS target
      FROM a, range(0, 21) r(k)),
o AS {tb_screening_obs},
c AS (
  SELECT t.patient_id, t.milestone, o.obs_id, o.obs_datetime, o.status,
         row_number() OVER (PARTITION BY t.patient_id, t.milestone
                            ORDER BY abs(epoch_us(o.obs_datetime) - epoch_us(t.target)), o.obs_datetime, o.obs_id) AS rn
  FROM t JOIN o ON o.person_id = t.patient_id
  WHERE abs(epoch_us(o.obs_datetime) - epoch_us(t.target)) < 14 * 86400000000)
SELECT patient_id, milestone, obs_id, obs_datetime, status FROM c WHERE rn = 1
