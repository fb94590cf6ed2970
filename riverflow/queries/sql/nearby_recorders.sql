-- uses: recorders_in_range
SELECT site_id AS flow_site, recorder, distance_m FROM recorders_in_range
WHERE site_id IN (SELECT site FROM site_list) AND site_id NOT IN (SELECT site_id FROM recorder_catalogue)
