SELECT site AS flow_site, n_listed,
       CASE WHEN site_id IS NULL THEN 'unknown' WHEN located THEN 'ok' ELSE 'no_position' END AS site_status,
       CASE WHEN located THEN x END AS x, CASE WHEN located THEN y END AS y, zone_group, zone_name
FROM (SELECT site, count(*) AS n_listed FROM site_list WHERE site IS NOT NULL GROUP BY site)
LEFT JOIN (SELECT *, isfinite(x) AND isfinite(y) AS located FROM sites) ON site = site_id
