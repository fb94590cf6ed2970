SELECT site_id, dataset_id, from_date, to_date
FROM series_summary JOIN dataset_types USING (dataset_id)
WHERE feature_code = 1 AND measurement_code = 2 AND collection_code = 1 AND data_code = 1
  AND from_date <= DATE '2007-07-31' AND to_date >= DATE '2018-06-30'
QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY to_date DESC, dataset_id) = 1
