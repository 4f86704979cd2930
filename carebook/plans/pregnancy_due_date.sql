-- One due date per person and visit day by source priority, its source, and whether the visit is too late.
SELECT person_id, pregnancy_date, coalesce(edd_lmp, edd_edc, edd_wkmn, edd_fh) AS due_date,
       CASE WHEN edd_lmp IS NOT NULL THEN 'LMP' WHEN edd_edc IS NOT NULL THEN 'EDC'
            WHEN edd_wkmn IS NOT NULL THEN 'GEST' WHEN edd_fh IS NOT NULL THEN 'FH' END AS due_date_source,
       CASE WHEN pregnancy_date >= coalesce(edd_lmp, edd_edc, edd_wkmn, edd_fh) + INTERVAL 37 DAY THEN 1 ELSE 0 END
         AS due_date_invalid
FROM {pregnancy_due_date_estimates}
