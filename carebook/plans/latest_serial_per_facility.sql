-- Highest five-digit clinic-number serial per facility code, 0 when none.
SELECT f.facility_id, f.code, coalesce(max(CAST(substr(i.identifier, 7, 5) AS BIGINT)), 0) AS latest_serial
FROM facility f LEFT JOIN patient_identifier i
  ON NOT i.voided AND i.identifier_type = 11 AND substr(i.identifier, 1, 5) = f.code
     AND regexp_full_match(substr(i.identifier, 7, 5), '[0-9]{5}')
GROUP BY f.facility_id, f.code
