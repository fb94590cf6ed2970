-- uses: recorder_gap_fill recorders_in_range
WITH own AS (SELECT * FROM recorder_days WHERE site_id NOT IN (SELECT site_id FROM recorder_gap_fill)),
days AS (
    SELECT o.site_id, recorder, ln(o.flow) AS y, ln(d.flow) AS x
    FROM own o JOIN recorders_in_range r ON r.site_id = o.site_id
    JOIN recorder_gap_fill d ON d.site_id = recorder AND d.obs_date = o.obs_date
    WHERE o.flow > 0 AND d.flow > 0
),
fits AS (
    SELECT site_id, recorder, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope, regr_r2(y, x) AS r2,
           count(*) AS n
    FROM days GROUP BY 1, 2 HAVING count(*) >= 8 AND min(x) < max(x) AND min(y) < max(y)
),
scored AS (SELECT *, CASE WHEN 1 - r2 <= 1e-12 THEN 'infinity'::DOUBLE ELSE r2 * (n - 2) / (1 - r2) END AS f FROM fits),
tied AS (SELECT * FROM scored QUALIFY f >= max(f) OVER (PARTITION BY site_id) * (1 - 1e-9)),
best AS (SELECT * FROM tied QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY recorder) = 1)
SELECT b.site_id, d.obs_date, coalesce(o.flow, exp(intercept + slope * ln(if(d.flow <= 0, 0.001, d.flow)))) AS flow,
       o.flow IS NULL AS estimated, recorder AS donor
FROM best b JOIN recorder_gap_fill d ON d.site_id = recorder
LEFT JOIN own o ON o.site_id = b.site_id AND o.obs_date = d.obs_date
