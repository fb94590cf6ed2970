-- Every site with each recorder within 50 km of it.
-- uses: recorder_catalogue
WITH located AS (SELECT * FROM sites WHERE isfinite(x) AND isfinite(y))
SELECT s.site_id, r.site_id AS recorder, sqrt(pow(s.x - r.x, 2) + pow(s.y - r.y, 2)) AS distance_m
FROM located s JOIN located r ON r.x BETWEEN s.x - 50000 AND s.x + 50000
WHERE r.site_id IN (SELECT site_id FROM recorder_catalogue) AND distance_m <= 50000
