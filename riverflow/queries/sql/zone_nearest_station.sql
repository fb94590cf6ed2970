-- uses: zone_centroids station_eto station_projection
SELECT zone_group, zone_name, month_end, station_id, sqrt(pow(p.x - z.x, 2) + pow(p.y - z.y, 2)) AS distance_m, eto_mm
FROM station_eto JOIN station_projection p USING (station_id, lon, lat)
JOIN zone_centroids z ON p.x BETWEEN z.x - 50000 AND z.x + 50000
WHERE NOT filled AND month_end BETWEEN DATE '2007-07-31' AND DATE '2018-06-30' AND distance_m <= 50000
QUALIFY row_number() OVER (PARTITION BY zone_group, zone_name, month_end ORDER BY distance_m, station_id) = 1
