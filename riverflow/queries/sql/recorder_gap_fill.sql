-- uses: recorder_grid
SELECT site_id, obs_date, flow, filled FROM recorder_grid
WHERE site_id NOT IN (SELECT site_id FROM recorder_grid WHERE flow IS NULL OR day_of_gap > 10)
