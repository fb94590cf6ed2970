-- uses: usage_plausibility
WITH trusted AS (FROM usage_plausibility WHERE plausible),
means AS (
    SELECT a.wap, a.source_use, a.month_end, a.water_use, a.used_volume, a.restr_allo,
           a.zone_group IS NOT NULL AND a.zone_name IS NOT NULL AS has_zone,
           avg(b.month_ratio) FILTER (a.zone_group = b.zone_group AND a.zone_name = b.zone_name) AS in_zone,
           avg(b.month_ratio) FILTER (a.zone_group = b.zone_group) AS in_group, avg(b.month_ratio) AS in_all
    FROM trusted a LEFT JOIN trusted b
      ON a.water_use = b.water_use AND month(a.month_end) = month(b.month_end) AND a.wap <> b.wap
    GROUP BY ALL
)
SELECT wap, source_use, month_end, water_use, used_volume,
       CASE WHEN NOT has_zone OR in_all IS NULL THEN 'none' WHEN in_zone IS NOT NULL THEN 'zone'
            WHEN in_group IS NOT NULL THEN 'group' ELSE 'overall' END AS ratio_level,
       CASE WHEN has_zone THEN restr_allo * coalesce(in_zone, in_group, in_all) END AS estimated_volume
FROM means
