SELECT site_id AS wap, obs_date, avg(reading) AS volume
FROM daily_values JOIN dataset_types USING (dataset_id)
WHERE feature_code = 1 AND measurement_code = 4 AND data_code = 1 AND isfinite(reading) AND reading >= 0
GROUP BY ALL
