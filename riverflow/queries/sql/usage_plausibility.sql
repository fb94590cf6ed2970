WITH kept AS (
    SELECT wap, water_use AS source_use, month_end,
           if(water_use IN ('industrial', 'municipal'), 'other', water_use) AS water_use, zone_group, zone_name,
           year(month_end + INTERVAL 6 MONTH)::INT AS water_year, restr_allo,
           CASE WHEN isfinite(used_volume) THEN used_volume END AS used_volume
    FROM usage_monthly JOIN sites ON site_id = wap
    WHERE month_end BETWEEN DATE '2007-07-31' AND DATE '2018-06-30' AND isfinite(restr_allo) AND restr_allo > 0
),
rated AS (
    SELECT *, used_volume / restr_allo AS month_ratio,
           sum(coalesce(used_volume, 0)) OVER w / sum(restr_allo) OVER w AS year_ratio
    FROM kept WINDOW w AS (PARTITION BY wap, water_use, water_year)
)
SELECT *, coalesce(year_ratio BETWEEN 0.04 AND 2 AND month_ratio >= 0.001, false) AS plausible FROM rated
