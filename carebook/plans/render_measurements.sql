-- Baseline CD4 as '<value> <units>' with one decimal and grouping; empty when not applicable.
SELECT b.patient_id,
       CASE WHEN b.value_numeric IS NOT NULL AND coalesce(c.is_numeric, false)
            THEN format('{:,.1f}', b.value_numeric) || ' ' || coalesce(c.units, 'null') ELSE '' END AS cell
FROM {baseline_obs_at_art_start} b LEFT JOIN concept c ON c.concept_id = b.concept_id
