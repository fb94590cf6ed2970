-- uses: usage_plausibility zone_nearest_station
SELECT zone_group, count(*) AS n_obs, regr_intercept(month_ratio, eto_mm) AS intercept,
       regr_slope(month_ratio, eto_mm) AS slope, regr_r2(month_ratio, eto_mm) AS r2
FROM usage_plausibility JOIN zone_nearest_station USING (zone_group, zone_name, month_end)
WHERE plausible AND water_use = 'irrigation'
GROUP BY zone_group HAVING count(*) >= 8 AND min(eto_mm) < max(eto_mm) AND min(month_ratio) < max(month_ratio)
