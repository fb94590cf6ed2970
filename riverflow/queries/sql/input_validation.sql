WITH passes AS (
    SELECT 'list_unknown' AS check_name, count(*) AS n_rows, count_if(site IN (SELECT site_id FROM sites)) AS n
    FROM site_list
    UNION ALL
    SELECT 'site_position', count(*), count_if(isfinite(x) AND isfinite(y)) FROM sites
    UNION ALL
    SELECT 'site_zone', count(*), count_if(zone_group IS NOT NULL AND zone_name IS NOT NULL) FROM sites
    UNION ALL
    SELECT 'value_missing', count(*), count_if(isfinite(reading)) FROM daily_values
    UNION ALL
    SELECT 'value_dataset', count(*), count_if(dataset_id IN (SELECT dataset_id FROM dataset_types)) FROM daily_values
    UNION ALL
    SELECT 'usage_wap', count(*), count_if(wap IN (SELECT site_id FROM sites)) FROM usage_monthly
    UNION ALL
    SELECT 'consent_wap', count(*), count_if(wap IN (SELECT site_id FROM sites)) FROM consents
    UNION ALL
    SELECT 'consent_dates', count(*), count_if(from_date <= coalesce(to_date, from_date)) FROM consents
    UNION ALL
    SELECT 'restriction_range', count(*), count_if(allowed_fraction BETWEEN 0 AND 1) FROM restrictions
    UNION ALL
    SELECT 'reach_link', count(*), count_if(downstream_id IS NULL OR downstream_id IN (SELECT reach_id FROM reaches))
    FROM reaches
    UNION ALL
    SELECT 'reach_polygon', count(*), count_if(reach_id IN (SELECT reach_id FROM unit_catchments WHERE len(rings) > 0))
    FROM reaches
)
SELECT check_name, n_rows, (n_rows - coalesce(n, 0))::BIGINT AS n_failed FROM passes
