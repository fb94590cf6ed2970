-- uses: usage_plausibility
WITH trusted AS (SELECT *, month(month_end)::INT AS month_of_year FROM usage_plausibility WHERE plausible)
SELECT 'zone' AS ratio_level, zone_group, zone_name, water_use, month_of_year, avg(month_ratio) AS ratio,
       count(*) AS n_rows
FROM trusted WHERE zone_group IS NOT NULL AND zone_name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'group', zone_group, NULL, water_use, month_of_year, avg(month_ratio), count(*)
FROM trusted WHERE zone_group IS NOT NULL GROUP BY zone_group, water_use, month_of_year
UNION ALL
SELECT 'overall', NULL, NULL, water_use, month_of_year, avg(month_ratio), count(*)
FROM trusted GROUP BY water_use, month_of_year
