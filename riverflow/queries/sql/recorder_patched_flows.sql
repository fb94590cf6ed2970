-- uses: recorder_grid
SELECT site_id, obs_date, flow, filled FROM recorder_grid WHERE flow IS NOT NULL AND day_of_gap <= 10
