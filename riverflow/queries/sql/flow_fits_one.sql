-- uses: gauging_pairs
WITH fits AS (
    SELECT flow_site, recorder, count(*) AS n_obs, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           regr_r2(y, x) AS r2
    FROM (SELECT *, ln(gauged_flow) AS y, ln(recorder_flow) AS x FROM gauging_pairs)
    GROUP BY flow_site, recorder HAVING count(*) >= 8 AND min(x) < max(x) AND min(y) < max(y)
)
SELECT *, CASE WHEN 1 - r2 <= 1e-12 THEN 'infinity'::DOUBLE ELSE r2 * (n_obs - 2) / (1 - r2) END AS f_value FROM fits
