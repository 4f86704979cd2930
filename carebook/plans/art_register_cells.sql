-- The ART register on 2012-07-01 as text, put together from its single columns.
WITH f AS (
  SELECT patient_id,
    max(CASE WHEN month = 6 THEN cd4_cell END) AS cd4_6, max(CASE WHEN month = 6 THEN weight_cell END) AS weight_6, max(CASE WHEN month = 6 THEN tb_cell END) AS tb_6,
    max(CASE WHEN month = 12 THEN cd4_cell END) AS cd4_12, max(CASE WHEN month = 12 THEN weight_cell END) AS weight_12, max(CASE WHEN month = 12 THEN tb_cell END) AS tb_12,
    max(CASE WHEN month = 18 THEN cd4_cell END) AS cd4_18, max(CASE WHEN month = 18 THEN weight_cell END) AS weight_18, max(CASE WHEN month = 18 THEN tb_cell END) AS tb_18,
    max(CASE WHEN month = 24 THEN cd4_cell END) AS cd4_24, max(CASE WHEN month = 24 THEN weight_cell END) AS weight_24, max(CASE WHEN month = 24 THEN tb_cell END) AS tb_24
  FROM {art_followup_milestones} GROUP BY patient_id),
wide AS (
  SELECT o.facility_id, o.row_no, [
    CAST(s.serial AS VARCHAR),
    CAST(o.person_id AS VARCHAR),
    strftime(a.art_start_date, '%Y-%m-%d %H:%M:%S'),
    i.ccc_number,
    i.universal_id,
    i.medical_record_number,
    d.name,
    d.gender,
    strftime(d.birthdate, '%d/%m/%Y'),
    format('{:.2f}', g.age_at_as_of),
    w.cell,
    p.phone,
    e.reason_cell,
    CASE WHEN b.who_stage_answer IN (1204, 1220) THEN 'WHO Stage 1' WHEN b.who_stage_answer IN (1205, 1221) THEN 'WHO Stage 2'
         WHEN b.who_stage_answer IN (1206, 1222) THEN 'WHO Stage 3' WHEN b.who_stage_answer IN (1207, 1223) THEN 'WHO Stage 4' END,
    format('{:,.1f}', b.cd4_value) || ' ' || coalesce(cc.units, 'null'),
    format('{:,.1f}', b.height) || ' ' || coalesce(ch.units, 'null'),
    format('{:,.1f}', b.weight) || ' ' || coalesce(cw.units, 'null'),
    x.cell,
    array_to_string(list_transform(n.start_dates, lambda d: strftime(d, '%m/%Y')), chr(10)),
    tb.cell,
    pr.cell,
    strftime(a.art_start_date, '%B'),
    f.cd4_6,
    f.weight_6,
    f.tb_6,
    f.cd4_12,
    f.weight_12,
    f.tb_12,
    f.cd4_18,
    f.weight_18,
    f.tb_18,
    f.cd4_24,
    f.weight_24,
    f.tb_24,
    CAST(t.transfer_in AS VARCHAR),
    strftime(a.art_start_date, '%Y-%m')] AS cells
  FROM {order_art_register} o
  LEFT JOIN {art_serial} s ON s.facility_id = o.facility_id AND s.person_id = o.person_id
  LEFT JOIN {art_transfer_status} t ON t.facility_id = o.facility_id AND t.person_id = o.person_id
  LEFT JOIN {art_start_date} a ON a.patient_id = o.person_id
  LEFT JOIN {identifier_columns} i ON i.patient_id = o.person_id
  LEFT JOIN {demographics} d ON d.person_id = o.person_id
  LEFT JOIN {patient_ages} g ON g.person_id = o.person_id
  LEFT JOIN {render_addresses} w ON w.person_id = o.person_id
  LEFT JOIN {attribute_columns} p ON p.person_id = o.person_id
  LEFT JOIN {render_eligibility} e ON e.person_id = o.person_id
  LEFT JOIN {art_start_baselines} b ON b.patient_id = o.person_id
  LEFT JOIN concept cc ON cc.concept_id = b.cd4_concept_id AND cc.is_numeric
  LEFT JOIN concept ch ON ch.concept_id = 5090
  LEFT JOIN concept cw ON cw.concept_id = 5089
  LEFT JOIN {render_date_lists} x ON x.person_id = o.person_id
  LEFT JOIN {inh_start_dates} n ON n.person_id = o.person_id
  LEFT JOIN {render_tb_treatment} tb ON tb.person_id = o.person_id
  LEFT JOIN {render_pregnancies} pr ON pr.person_id = o.person_id
  LEFT JOIN f ON f.patient_id = o.person_id)
SELECT facility_id, row_no, i AS column_no, [
    'Serial Number',
    'Person ID',
    'Date ART Started',
    'Unique Patient Number',
    'Universal ID',
    'Medical Record Number',
    'Name',
    'Sex',
    'Date of Birth',
    'Age',
    'Address',
    'Phone Number',
    'Reason Medically Eligible for ART',
    'WHO Stage at ART Start',
    'CD4 at ART Start',
    'Height at ART Start',
    'Weight at ART Start',
    'CTX Start Dates',
    'INH Start Dates',
    'TB Treatment Start Dates',
    'Pregnancies',
    'Month 0',
    '6 Month CD4',
    '6 Month Weight',
    '6 Month TB Status',
    '12 Month CD4',
    '12 Month Weight',
    '12 Month TB Status',
    '18 Month CD4',
    '18 Month Weight',
    '18 Month TB Status',
    '24 Month CD4',
    '24 Month Weight',
    '24 Month TB Status',
    'Transfer Status',
    'Year Month Sorting'][i] AS label, coalesce(cells[i], '') AS cell
FROM wide, range(1, 37) r(i)
