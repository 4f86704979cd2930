-- TB treatment start months, then the registration number when not blank.
SELECT person_id,
       array_to_string(list_concat(list_transform(start_dates, lambda d: strftime(d, '%m/%Y')),
                                   CASE WHEN tb_registration_no IS NOT NULL AND NOT regexp_full_match(tb_registration_no, '\s*')
                                        THEN [tb_registration_no] ELSE [] END), chr(10)) AS cell
FROM {tb_treatment_starts}
