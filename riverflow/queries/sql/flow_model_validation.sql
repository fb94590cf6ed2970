-- Really refits each model once per day left out.
-- uses: flow_models
WITH days AS (
    SELECT m.flow_site, a.obs_date, len(predictors) = 2 AS two,
           ln(a.gauged_flow) AS y, ln(a.recorder_flow) AS x1, ln(b.recorder_flow) AS x2
    FROM flow_models m
    JOIN gauging_pairs a ON a.flow_site = m.flow_site AND a.recorder = predictors[1]
    JOIN gauging_pairs b ON b.flow_site = m.flow_site AND b.recorder = predictors[-1] AND b.obs_date = a.obs_date
),
refits AS (
    SELECT d.flow_site, d.obs_date, d.two, d.y, d.y - avg(o.y) AS dy, d.x1 - avg(o.x1) AS d1, d.x2 - avg(o.x2) AS d2,
           var_pop(o.x1) AS s11, var_pop(o.x2) AS s22, covar_pop(o.x1, o.x2) AS s12,
           covar_pop(o.x1, o.y) AS s1y, covar_pop(o.x2, o.y) AS s2y
    FROM days d JOIN days o ON o.flow_site = d.flow_site AND o.obs_date <> d.obs_date
    GROUP BY d.flow_site, d.obs_date, d.two, d.y, d.x1, d.x2
),
misses AS (
    SELECT *, CASE WHEN NOT two THEN dy - d1 * s1y / nullif(s11, 0)
                   WHEN s12 * s12 < (1 - 1e-12) * s11 * s22
                   THEN dy - (d1 * (s1y * s22 - s2y * s12) + d2 * (s2y * s11 - s1y * s12))
                       / (s11 * s22 - s12 * s12) END AS miss
    FROM refits
)
SELECT flow_site, count(*) AS n_obs, CASE WHEN count(miss) = count(*) THEN sqrt(avg(miss * miss)) END AS rmse_log,
       CASE WHEN count(miss) = count(*) THEN 1 - avg(miss * miss) / var_pop(y) END AS skill
FROM misses GROUP BY flow_site
