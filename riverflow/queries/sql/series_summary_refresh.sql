WITH held AS (
    SELECT site_id, dataset_id, min(obs_date) AS earliest, max(obs_date) AS latest
    FROM daily_values WHERE isfinite(reading) GROUP BY ALL
)
SELECT site_id, dataset_id, least(s.from_date, earliest) AS from_date, greatest(s.to_date, latest) AS to_date,
       CASE WHEN s.site_id IS NULL THEN 'inserted'
            WHEN least(s.from_date, earliest) IS DISTINCT FROM s.from_date
              OR greatest(s.to_date, latest) IS DISTINCT FROM s.to_date THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM series_summary s FULL JOIN held USING (site_id, dataset_id)
