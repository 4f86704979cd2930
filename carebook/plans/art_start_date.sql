-- ART start date as known on 2012-07-01, per enrolled patient.
SELECT patient_id, CASE WHEN first_arv_date <= TIMESTAMP '2012-07-01 00:00:00' THEN first_arv_date END AS art_start_date
FROM {care_enrollment}
