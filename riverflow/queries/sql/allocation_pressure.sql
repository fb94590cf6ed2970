-- uses: annual_low_flows catchment_allocation
WITH rates AS (
    SELECT flow_site, water_year,
           sum(allocation) / (make_date(water_year, 7, 1) - make_date(water_year - 1, 7, 1)) / 86400 AS allocated_rate
    FROM catchment_allocation GROUP BY 1, 2
),
lows AS (SELECT flow_site, max(mean_low_natural_flow) AS mean_low_natural_flow FROM annual_low_flows GROUP BY 1)
SELECT *, CASE WHEN mean_low_natural_flow > 1e-6 THEN allocated_rate / mean_low_natural_flow END AS share_of_low_flow
FROM rates JOIN lows USING (flow_site)
