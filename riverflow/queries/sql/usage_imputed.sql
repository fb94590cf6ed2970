-- uses: usage_plausibility usage_ratios
SELECT wap, source_use, month_end, water_use, zone_group, zone_name, restr_allo, ratio,
       coalesce(ratio_level, 'none') AS ratio_level, NOT plausible AS imputed,
       if(plausible, used_volume, restr_allo * ratio) AS used_volume
FROM (SELECT *, month(month_end) AS month_of_year FROM usage_plausibility)
LEFT JOIN usage_ratios USING (zone_group, zone_name, water_use, month_of_year)
