WITH features AS (
    SELECT 'sites' AS layer, site_id AS feature_key, 0 AS piece,
           if(isfinite(x) AND isfinite(y), [{'x': x, 'y': y}], []) AS points
    FROM sites
    UNION ALL
    SELECT 'reaches', reach_id::VARCHAR, 0, vertices FROM reaches
    UNION ALL
    SELECT 'unit_catchments', reach_id::VARCHAR, piece, flatten(rings) FROM unit_catchments
    UNION ALL
    SELECT 'zones', zone_name, piece, flatten(rings) FROM zones
)
SELECT layer, feature_key, piece, coalesce(len(points), 0) AS n_vertices,
       list_min([p.x FOR p IN points]) AS min_x, list_min([p.y FOR p IN points]) AS min_y,
       list_max([p.x FOR p IN points]) AS max_x, list_max([p.y FOR p IN points]) AS max_y
FROM features
