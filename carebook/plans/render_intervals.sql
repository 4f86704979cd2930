-- Medication intervals as 'start - stop' lines per person and drug.
SELECT person_id, drug,
       string_agg(coalesce(strftime(start_time, '%d/%m/%Y'), 'Unknown') || ' - ' || coalesce(strftime(stop_time, '%d/%m/%Y'), ''),
                  chr(10) ORDER BY interval_no) AS cell
FROM {medication_intervals} GROUP BY person_id, drug
