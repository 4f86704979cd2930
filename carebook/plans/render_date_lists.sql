-- CTX start months, one per line.
SELECT person_id, array_to_string(list_transform(start_dates, lambda d: strftime(d, '%m/%Y')), chr(10)) AS cell
FROM {ctx_start_dates}
