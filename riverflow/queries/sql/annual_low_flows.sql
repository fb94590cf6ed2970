-- uses: natural_flow
WITH weeks AS (
    SELECT flow_site, water_year, count(*) OVER w AS n, avg(flow) OVER w AS observed,
           avg(natural_flow) OVER w AS naturalised
    FROM (SELECT *, year(obs_date + INTERVAL 6 MONTH)::INT AS water_year FROM natural_flow)
    WINDOW w AS (PARTITION BY flow_site, water_year ORDER BY obs_date
        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
),
years AS (
    SELECT flow_site, water_year, count(*)::INT AS n_days,
           min(observed) FILTER (n = 7) AS low_flow, min(naturalised) FILTER (n = 7) AS low_natural_flow
    FROM weeks GROUP BY 1, 2 HAVING max(n) = 7
)
SELECT *, avg(low_flow) OVER site AS mean_low_flow, avg(low_natural_flow) OVER site AS mean_low_natural_flow
FROM years WINDOW site AS (PARTITION BY flow_site)
