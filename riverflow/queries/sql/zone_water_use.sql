-- uses: usage_imputed
SELECT CASE grouping(zone_group, zone_name) WHEN 0 THEN 'zone' WHEN 1 THEN 'group' ELSE 'overall' END AS report_level,
       zone_group, zone_name, water_year, count(DISTINCT wap) AS n_waps, sum(restr_allo) AS restr_allo,
       sum(volume) AS used_volume, sum(if(imputed, 0, volume)) / nullif(sum(volume), 0) AS measured_share
FROM (
    SELECT *, coalesce(used_volume, 0) AS volume, year(month_end + INTERVAL 6 MONTH)::INT AS water_year
    FROM usage_imputed
)
GROUP BY water_year, ROLLUP (zone_group, zone_name)
