-- First WHO stage as 'WHO Stage n' and its date, empty for other answers.
SELECT person_id,
       coalesce(CASE WHEN value_coded IN (1204, 1220) THEN 'WHO Stage 1' WHEN value_coded IN (1205, 1221) THEN 'WHO Stage 2'
            WHEN value_coded IN (1206, 1222) THEN 'WHO Stage 3' WHEN value_coded IN (1207, 1223) THEN 'WHO Stage 4' END
         || chr(10) || strftime(obs_datetime, '%d/%m/%Y'), '') AS cell
FROM {first_who_stage}
