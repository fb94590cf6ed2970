-- The rows of the checked river-flow datasets, from recorders and from gaugings.
SELECT site_id, dataset_id, if(collection_code = 1, 'recorder', 'manual') AS kind, obs_date,
       CASE WHEN isfinite(reading) THEN reading END AS reading
FROM daily_values JOIN dataset_types USING (dataset_id)
WHERE feature_code = 1 AND measurement_code = 2 AND data_code = 1 AND collection_code IN (1, 2)
