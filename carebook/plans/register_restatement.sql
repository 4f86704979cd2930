-- The ART register for 2012-07-01 without records entered later, against the one with them, cell by cell.
WITH old_cells AS (
  WITH encounter AS (SELECT * FROM main.encounter WHERE date_created <= TIMESTAMP '2012-07-01 00:00:00'),
  obs AS (SELECT * FROM main.obs WHERE date_created <= TIMESTAMP '2012-07-01 00:00:00'),
  person_attribute AS (SELECT * FROM main.person_attribute WHERE date_created <= TIMESTAMP '2012-07-01 00:00:00'),
  patient_identifier AS (SELECT * FROM main.patient_identifier WHERE date_created <= TIMESTAMP '2012-07-01 00:00:00')
  SELECT * FROM {art_register_cells}),
new_cells AS (SELECT * FROM {art_register_cells}),
a AS (SELECT c.facility_id, CAST(p.cell AS BIGINT) AS person_id, c.label, c.cell FROM old_cells c
      JOIN old_cells p ON p.facility_id = c.facility_id AND p.row_no = c.row_no AND p.label = 'Person ID'),
b AS (SELECT c.facility_id, CAST(p.cell AS BIGINT) AS person_id, c.label, c.cell FROM new_cells c
      JOIN new_cells p ON p.facility_id = c.facility_id AND p.row_no = c.row_no AND p.label = 'Person ID')
SELECT facility_id, person_id, label, a.cell AS submitted, b.cell AS current
FROM a FULL JOIN b USING (facility_id, person_id, label) WHERE a.cell IS DISTINCT FROM b.cell
