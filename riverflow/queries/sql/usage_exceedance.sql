WITH years AS (
    SELECT wap, year(month_end + INTERVAL 6 MONTH)::INT AS water_year, zone_group,
           sum(if(isfinite(restr_allo) AND restr_allo > 0, restr_allo, 0)) AS restr_allo,
           sum(if(isfinite(used_volume) AND used_volume > 0, used_volume, 0)) AS used_volume
    FROM usage_monthly LEFT JOIN sites ON site_id = wap GROUP BY 1, 2, 3
)
SELECT *, used_volume - restr_allo AS excess,
       (rank() OVER (PARTITION BY zone_group, water_year ORDER BY used_volume - restr_allo DESC))::INT AS excess_rank
FROM years WHERE used_volume > restr_allo
