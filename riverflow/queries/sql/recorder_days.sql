-- uses: recorder_catalogue flow_readings
SELECT site_id, obs_date, avg(reading) AS flow, count(*) AS n_readings, obs_date <= DATE '2018-06-30' AS in_period
FROM flow_readings JOIN recorder_catalogue USING (site_id, dataset_id)
WHERE reading IS NOT NULL AND obs_date >= DATE '2007-07-31' GROUP BY site_id, obs_date
