-- Pre-ART and ART cohort sizes per facility as of 2012-07-01, zeros included.
WITH pre AS {pre_art_cohort}, art AS {art_cohort}
SELECT f.facility_id, 'pre_art' AS register, (SELECT count(DISTINCT person_id) FROM pre WHERE pre.facility_id = f.facility_id) AS member_count FROM facility f
UNION ALL
SELECT f.facility_id, 'art', (SELECT count(DISTINCT person_id) FROM art WHERE art.facility_id = f.facility_id) FROM facility f
