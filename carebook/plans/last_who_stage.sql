-- Latest WHO stage obs per person as A1-A4 / P1-P4.
SELECT person_id,
       CASE value_coded WHEN 1204 THEN 'A1' WHEN 1205 THEN 'A2' WHEN 1206 THEN 'A3' WHEN 1207 THEN 'A4'
                        WHEN 1220 THEN 'P1' WHEN 1221 THEN 'P2' WHEN 1222 THEN 'P3' WHEN 1223 THEN 'P4' END
         AS last_who_stage,
       obs_datetime AS last_who_stage_date
FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY obs_datetime DESC, obs_id DESC) AS rn
      FROM obs WHERE NOT voided AND concept_id IN (1224, 5356))
WHERE rn = 1
