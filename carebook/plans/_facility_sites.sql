-- Every (facility, site) pair.
SELECT DISTINCT facility_id, unnest(location_ids) AS location_id FROM facility
