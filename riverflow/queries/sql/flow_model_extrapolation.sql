-- uses: flow_estimates
WITH used AS (
    SELECT t.flow_site, gauged_flow
    FROM model_terms t JOIN gauging_pairs p ON p.flow_site = t.flow_site AND recorder = site_id
    GROUP BY t.flow_site, obs_date, gauged_flow, n_terms HAVING count(*) = n_terms
),
ranges AS (
    SELECT flow_site, min(gauged_flow) AS lowest_gauging, max(gauged_flow) AS highest_gauging FROM used GROUP BY 1
)
SELECT flow_site, lowest_gauging, highest_gauging, count(*) AS n_days,
       count(*) FILTER (flow < lowest_gauging - 1e-6) AS days_below,
       count(*) FILTER (flow > highest_gauging + 1e-6) AS days_above
FROM ranges JOIN flow_estimates USING (flow_site) GROUP BY 1, 2, 3
