-- People in care whose return date passed before 2012-07-01 without a visit since, with contact details.
SELECT c.facility_id, c.person_id, r.return_date,
       CAST(date_diff('day', CAST(r.return_date AS DATE), DATE '2012-07-01') AS INTEGER) AS days_late,
       coalesce(o.outcome = 'LTFU', false) AS lost, d.name, a.phone, w.cell AS address
FROM {active_in_care_cohort} c
JOIN {last_return_date} r ON r.person_id = c.person_id AND r.return_date < TIMESTAMP '2012-07-01 00:00:00'
LEFT JOIN {care_outcome} o ON o.person_id = c.person_id
LEFT JOIN {demographics} d ON d.person_id = c.person_id
LEFT JOIN {attribute_columns} a ON a.person_id = c.person_id
LEFT JOIN {render_addresses} w ON w.person_id = c.person_id
WHERE (o.outcome IS NULL OR o.outcome = 'LTFU')
  AND NOT EXISTS (SELECT 1 FROM encounter e WHERE e.patient_id = c.person_id AND NOT e.voided
                  AND e.encounter_datetime >= date_trunc('day', r.return_date)
                  AND e.encounter_datetime <= TIMESTAMP '2012-07-01 00:00:00')
