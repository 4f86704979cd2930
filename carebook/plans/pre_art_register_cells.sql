-- The pre-ART register on 2012-07-01 as text, put together from its single columns.
WITH m AS (
  SELECT person_id, max(CASE WHEN drug = 'CTX' THEN cell END) AS ctx, max(CASE WHEN drug = 'FLUCONAZOLE' THEN cell END) AS fluconazole,
         max(CASE WHEN drug = 'TB' THEN cell END) AS tb
  FROM {render_intervals} GROUP BY person_id),
wide AS (
  SELECT o.facility_id, o.row_no, [
    CAST(o.person_id AS VARCHAR),
    CAST(s.serial AS VARCHAR),
    strftime(h.enrollment_date, '%Y-%m-%d %H:%M:%S'),
    strftime(v.encounter_datetime, '%Y-%m-%d %H:%M:%S'),
    i.ccc_number,
    i.universal_id,
    i.medical_record_number,
    d.name,
    strftime(d.birthdate, '%d/%m/%Y'),
    format('{:.2f}', g.age_at_enrollment),
    d.gender,
    y.entry_point,
    strftime(h.enrollment_date, '%Y-%m-%d %H:%M:%S'),
    m.ctx,
    m.fluconazole,
    m.tb,
    pr.cell,
    c.cell,
    w.cell,
    e.date_cell,
    e.reason_cell,
    strftime(a.art_start_date, '%Y-%m-%d %H:%M:%S'),
    strftime(l.encounter_datetime, '%Y-%m-%d %H:%M:%S'),
    l.location_name,
    strftime(r.return_date, '%Y-%m-%d %H:%M:%S'),
    CAST(t.transfer_in AS VARCHAR)] AS cells
  FROM {order_pre_art_register} o
  LEFT JOIN {pre_art_serial} s ON s.facility_id = o.facility_id AND s.person_id = o.person_id
  LEFT JOIN {transfer_status} t ON t.facility_id = o.facility_id AND t.person_id = o.person_id
  LEFT JOIN {first_encounter_at_facility} v ON v.facility_id = o.facility_id AND v.person_id = o.person_id
  LEFT JOIN {care_enrollment} h ON h.patient_id = o.person_id
  LEFT JOIN {identifier_columns} i ON i.patient_id = o.person_id
  LEFT JOIN {demographics} d ON d.person_id = o.person_id
  LEFT JOIN {patient_ages} g ON g.person_id = o.person_id
  LEFT JOIN {entry_points} y ON y.person_id = o.person_id
  LEFT JOIN {render_pregnancies} pr ON pr.person_id = o.person_id
  LEFT JOIN {care_outcome} c ON c.person_id = o.person_id
  LEFT JOIN {render_who_stage} w ON w.person_id = o.person_id
  LEFT JOIN {render_eligibility} e ON e.person_id = o.person_id
  LEFT JOIN {art_start_date} a ON a.patient_id = o.person_id
  LEFT JOIN {last_hiv_encounter} l ON l.patient_id = o.person_id
  LEFT JOIN {last_return_date} r ON r.person_id = o.person_id
  LEFT JOIN m ON m.person_id = o.person_id)
SELECT facility_id, row_no, i AS column_no, [
    'Person ID',
    'Serial Number',
    'Date Chronic HIV Care Started',
    'First Encounter Date At Facility',
    'Unique Patient Number',
    'Universal ID',
    'Medical Record Number',
    'Name',
    'Date of Birth',
    'Age at Enrollment',
    'Sex',
    'Entry Point',
    'Confirmed HIV Date',
    'CTX Start Stop Date',
    'Fluconazole Start Stop Date',
    'TB Treatment Start Stop Date',
    'Pregnancy EDD and Referral',
    'LTFU TO DEAD',
    'WHO Clinical Stage',
    'Date Medically Eligible for ART',
    'Reason Medically Eligible for ART',
    'Date ART Started',
    'Last HIV Encounter Date',
    'Last HIV Encounter Location',
    'Last Return to Clinic Date',
    'Transfer Status'][i] AS label, coalesce(cells[i], '') AS cell
FROM wide, range(1, 27) r(i)
