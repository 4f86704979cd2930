-- ARV regimens per patient, from runs of days with the same list of drugs.
WITH day AS (
  SELECT patient_id, CAST(encounter_date AS DATE) AS d, list_filter([
         CASE WHEN max(abacavir) = 1 THEN 'abacavir' END, CASE WHEN max(atazanavir) = 1 THEN 'atazanavir' END, CASE WHEN max(darunavir) = 1 THEN 'darunavir' END,
         CASE WHEN max(didanosine) = 1 THEN 'didanosine' END, CASE WHEN max(efavirenz) = 1 THEN 'efavirenz' END, CASE WHEN max(emtricitabine) = 1 THEN 'emtricitabine' END,
         CASE WHEN max(etravirine) = 1 THEN 'etravirine' END, CASE WHEN max(indinavir) = 1 THEN 'indinavir' END, CASE WHEN max(lamivudine) = 1 THEN 'lamivudine' END,
         CASE WHEN max(lopinavir) = 1 THEN 'lopinavir' END, CASE WHEN max(nelfinavir) = 1 THEN 'nelfinavir' END, CASE WHEN max(nevirapine) = 1 THEN 'nevirapine' END,
         CASE WHEN max(raltegravir) = 1 THEN 'raltegravir' END, CASE WHEN max(ritonavir) = 1 THEN 'ritonavir' END, CASE WHEN max(stavudine) = 1 THEN 'stavudine' END,
         CASE WHEN max(tenofovir) = 1 THEN 'tenofovir' END, CASE WHEN max(zidovudine) = 1 THEN 'zidovudine' END, CASE WHEN max(unknown) = 1 THEN 'unknown' END,
         CASE WHEN max(other) = 1 THEN 'other' END], lambda x: x IS NOT NULL) AS drugs
  FROM {arv_current}
  WHERE patient_id NOT IN (SELECT person_id FROM person_attribute WHERE NOT voided AND person_attribute_type_id = 28
                           AND lower(rtrim(value)) = 'true')
  GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY d)
            - row_number() OVER (PARTITION BY patient_id, drugs ORDER BY d) AS run FROM day),
regimen AS (
  SELECT patient_id, drugs, min(d) AS start_date, max(d) AS last_date, count(*) AS visit_days
  FROM numbered GROUP BY patient_id, drugs, run),
switch AS (
  SELECT *, row_number() OVER w AS regimen_no, coalesce(lag(drugs) OVER w, []) AS before
  FROM regimen WINDOW w AS (PARTITION BY patient_id ORDER BY start_date))
SELECT patient_id, regimen_no, array_to_string(drugs, '+') AS drugs, start_date, last_date, visit_days, len(drugs) >= 3 AS on_art,
       array_to_string(list_filter(drugs, lambda x: NOT list_contains(before, x)), '+') AS added,
       array_to_string(list_filter(before, lambda x: NOT list_contains(drugs, x)), '+') AS dropped
FROM switch
