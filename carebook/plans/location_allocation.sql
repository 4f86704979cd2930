-- Each site, allocated when a facility that is not retired lists it.
SELECT l.location_id,
       l.location_id IN (SELECT unnest(location_ids) FROM facility WHERE NOT retired) AS allocated
FROM care_location l
