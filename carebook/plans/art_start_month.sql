-- Cohort month and month name of each ART start.
SELECT patient_id, strftime(art_start_date, '%Y-%m') AS year_month, strftime(art_start_date, '%B') AS month_name
FROM {art_start_date} WHERE art_start_date IS NOT NULL
