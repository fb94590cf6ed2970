-- uses: gauging_pairs
WITH days AS (
    SELECT flow_site, a.recorder AS recorder_1, b.recorder AS recorder_2,
           ln(a.gauged_flow) AS y, ln(a.recorder_flow) AS x1, ln(b.recorder_flow) AS x2
    FROM gauging_pairs a JOIN gauging_pairs b USING (flow_site, obs_date) WHERE a.recorder < b.recorder
),
moments AS (
    SELECT flow_site, recorder_1, recorder_2, count(*) AS n_obs, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2,
           var_pop(y) AS syy, var_pop(x1) AS s11, var_pop(x2) AS s22,
           covar_pop(x1, x2) AS s12, covar_pop(x1, y) AS s1y, covar_pop(x2, y) AS s2y
    FROM days GROUP BY 1, 2, 3 HAVING count(*) >= 8 AND min(y) < max(y) AND min(x1) < max(x1) AND min(x2) < max(x2)
),
solved AS (
    SELECT *, (s1y * s22 - s2y * s12) / (s11 * s22 - s12 * s12) AS slope_1,
           (s2y * s11 - s1y * s12) / (s11 * s22 - s12 * s12) AS slope_2,
           (s1y * s1y / s11 + pow(s2y - s12 * s1y / s11, 2) / (s22 - s12 * s12 / s11)) / syy AS r2
    FROM moments WHERE s12 * s12 < (1 - 1e-12) * s11 * s22
)
SELECT flow_site, recorder_1, recorder_2, n_obs, my - slope_1 * m1 - slope_2 * m2 AS intercept, slope_1, slope_2, r2,
       CASE WHEN 1 - r2 <= 1e-12 THEN 'infinity'::DOUBLE ELSE r2 * (n_obs - 3) / (2 * (1 - r2)) END AS f_value
FROM solved
