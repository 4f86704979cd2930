-- First snapshot meeting an age rule per person, with reason, evidence, and the date unless after ART start.
WITH s AS {clinical_snapshots},
b AS (SELECT person_id, birthdate FROM person WHERE birthdate IS NOT NULL),
x AS (
  SELECT s.*, 12 * (year(s.obs_datetime) - year(b.birthdate)) + (month(s.obs_datetime) - month(b.birthdate))
              - CASE WHEN day(s.obs_datetime) < day(b.birthdate) THEN 1 ELSE 0 END AS age,
         'CD4 Count: ' || CAST(CAST(round(cd4_count) AS BIGINT) AS VARCHAR) AS cl,
         'CD4 %: ' || CAST(CAST(round(cd4_percent) AS BIGINT) AS VARCHAR) AS pl,
         'WHO Stage ' || CAST(peds_stage AS VARCHAR) AS ps, 'WHO Stage ' || CAST(adult_stage AS VARCHAR) AS ads
  FROM s JOIN b ON b.person_id = s.person_id),
r AS (
  SELECT person_id, obs_id, obs_datetime,
    CASE
      WHEN age < 144 AND peds_stage = 4 THEN 'Clinical Only|' || ps
      WHEN age < 144 AND peds_stage = 3 AND cd4_count < 500 AND cd4_percent < 25 THEN 'Clinical + CD4|' || ps || chr(10) || cl || chr(10) || pl
      WHEN age < 18 AND peds_stage = 2 AND cd4_count < 500 AND coalesce(pcr_positive, false)
        THEN 'Clinical + CD4 + HIV DNA PCR|' || ps || chr(10) || cl || chr(10) || 'HIV DNA PCR: Positive'
      WHEN age < 18 AND peds_stage = 1 AND coalesce(pcr_positive, false) THEN 'Clinical + HIV DNA PCR|' || ps || chr(10) || 'HIV DNA PCR: Positive'
      WHEN age >= 18 AND age < 60 AND peds_stage IN (1, 2) AND cd4_percent < 20 THEN 'Clinical + CD4|' || ps || chr(10) || pl
      WHEN age >= 60 AND age < 144 AND peds_stage IN (1, 2) AND cd4_percent < 25 THEN 'Clinical + CD4|' || ps || chr(10) || pl
      WHEN age >= 144 AND peds_stage IN (1, 2) AND cd4_count < 350 THEN 'Clinical + CD4|' || ps || chr(10) || cl
      WHEN age >= 144 AND adult_stage IN (1, 2) AND cd4_count < 350 THEN 'Clinical + CD4|' || ads || chr(10) || cl
      WHEN age >= 144 AND adult_stage IN (3, 4) THEN 'Clinical Only|' || ads
    END AS hit
  FROM x),
f AS (SELECT person_id, obs_datetime, hit,
             row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime, obs_id) AS rn
      FROM r WHERE hit IS NOT NULL),
a AS {art_start_date}
SELECT f.person_id,
       CASE WHEN a.art_start_date IS NOT NULL AND f.obs_datetime > a.art_start_date THEN NULL ELSE f.obs_datetime END
         AS eligibility_date,
       split_part(f.hit, '|', 1) AS reason, split_part(f.hit, '|', 2) AS evidence
FROM f LEFT JOIN a ON a.patient_id = f.person_id WHERE f.rn = 1
