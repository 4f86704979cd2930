-- Eligibility as a reason cell with evidence lines and a date cell.
SELECT person_id, reason || chr(10) || evidence AS reason_cell, coalesce(strftime(eligibility_date, '%d/%m/%Y'), '') AS date_cell
FROM {art_eligibility}
