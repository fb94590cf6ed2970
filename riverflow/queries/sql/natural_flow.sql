-- uses: flow_estimates site_usage_rate
SELECT flow_site, obs_date, flow, coalesce(u.usage_rate, 0) AS usage_rate,
       flow + coalesce(u.usage_rate, 0) AS natural_flow
FROM flow_estimates LEFT JOIN site_usage_rate u USING (flow_site, obs_date)
