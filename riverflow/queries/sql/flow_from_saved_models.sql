-- uses: recorder_days model_terms
SELECT flow_site, obs_date, exp(intercept + sum(slope * ln(if(flow <= 0, 0.001, flow)))) AS flow
FROM model_terms JOIN recorder_days USING (site_id) WHERE NOT in_period
GROUP BY flow_site, obs_date, intercept, n_terms HAVING count(*) = n_terms
