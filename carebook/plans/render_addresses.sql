-- The chosen address of each person as six labeled lines.
SELECT d.person_id,
  'Village: ' || coalesce(a.city_village, '___') || chr(10) ||
  'Sublocation: ' || coalesce(a.address5, '___') || ', Location: ' || coalesce(a.address6, '___') || chr(10) ||
  'Division: ' || coalesce(a.address4, '___') || ', District: ' || coalesce(a.county_district, '___') || chr(10) ||
  'Province: ' || coalesce(a.state_province, '___') || ', Postal Code: ' || coalesce(a.postal_code, '___') || chr(10) ||
  'GPS: ' || coalesce(a.latitude, '___') || ', ' || coalesce(a.longitude, '___') || chr(10) ||
  'Country: ' || coalesce(a.country, '___') AS cell
FROM {demographics} d JOIN person_address a ON a.person_address_id = d.person_address_id
