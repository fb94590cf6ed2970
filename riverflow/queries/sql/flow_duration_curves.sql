-- uses: natural_flow
SELECT flow_site, unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS exceedance_pct,
       unnest(quantile_cont(n.flow, [0.99, 0.95, 0.9, 0.75, 0.5, 0.25, 0.1, 0.05, 0.01])) AS flow,
       unnest(quantile_cont(n.natural_flow, [0.99, 0.95, 0.9, 0.75, 0.5, 0.25, 0.1, 0.05, 0.01])) AS natural_flow
FROM natural_flow n GROUP BY flow_site
