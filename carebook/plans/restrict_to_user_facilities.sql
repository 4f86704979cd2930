-- Pre-ART cohort rows of the facilities granted to user 5.
SELECT c.facility_id, c.person_id FROM {pre_art_cohort} c
WHERE c.facility_id IN (SELECT facility_id FROM user_facility WHERE user_id = 5)
